"""Staging, daily-metrics and weekly-summary layers.

Plan shape: one hash exchange on symbol and slice of the calendar feeds the
daily window.  No week crosses a slice, so the weekly aggregate keeps that
partitioning, and raw bars reach weekly summaries with a single shuffle.  Only
the few bars that windows reach beyond a slice are shuffled besides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.expressions import (
    round_half_away,
    safe_div,
    week_start,
    with_nan_as_null,
)
from barworks.operators.series import SLICE, in_slices, own_bars, series_window
from barworks.schemas import DAILY_COLUMNS, PRICE_COLUMNS, STAGING_COLUMNS, WEEKLY_COLUMNS


def staging_bars(raw: DataFrame) -> DataFrame:
    """The seven bar columns of the raw table, unchanged (NaN stays NaN)."""
    return raw.select(*STAGING_COLUMNS)


def day_direction(open_: Column, close: Column) -> Column:
    """'Up', 'Down', or 'Flat' -- also 'Flat' when either price is missing."""
    return F.when(close > open_, "Up").when(close < open_, "Down").otherwise("Flat")


def daily_metrics(bars: DataFrame) -> DataFrame:
    """Per bar: return, intraday volatility, 5-row moving average, weekday, direction.

    One row out per row in.  NaN prices count as NULL.  Returns and the moving
    average follow rows, not calendar days, so they cross weekends and gaps.
    """
    return _sliced_daily_metrics(bars).drop(SLICE)


def _sliced_daily_metrics(bars: DataFrame, first_day: str = "sunday") -> DataFrame:
    """Daily metrics with the slice of the series that each bar lies in."""
    b = with_nan_as_null(bars.select(*STAGING_COLUMNS), PRICE_COLUMNS)
    series = series_window()
    prev_close = F.lag("close").over(series)
    metrics = in_slices(b, before=4, first_day=first_day).select(
        "*",
        round_half_away(safe_div(F.col("close") - prev_close, prev_close) * 100).alias(
            "daily_return"
        ),
        round_half_away(
            safe_div(F.col("high") - F.col("low"), F.col("open")) * 100
        ).alias("daily_volatility"),
        round_half_away(F.avg("close").over(series.rowsBetween(-4, 0))).alias(
            "moving_avg_5d"
        ),
        F.dayofweek("date").cast("long").alias("day_of_week"),
        day_direction(F.col("open"), F.col("close")).alias("day_direction"),
    )
    return own_bars(metrics).select(*DAILY_COLUMNS, SLICE)


def weekly_summary(
    daily: DataFrame, first_day: str = "sunday", ordered: bool = True
) -> DataFrame:
    """Per symbol and week: mean return and volatility, range, volume, days, open, close.

    The means take the already rounded daily values and skip NULLs.  The week's
    open is the open on its earliest date and the close the close on its
    latest; when either boundary date holds more than one bar of the symbol the
    job fails rather than pick one.  Newest week first when ``ordered``;
    consumers that regroup the weeks pass ``ordered=False`` to skip the sort.
    """
    # Bars that come with their slice are grouped where they are.
    series = ["symbol", SLICE] if SLICE in daily.columns else ["symbol"]
    d = (
        daily.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
        .withColumn("week_starting", week_start(F.col("date"), first_day))
        .withColumn(
            "_bars_that_day", F.count(F.lit(1)).over(Window.partitionBy(*series, "date"))
        )
    )
    weeks = d.groupBy("week_starting", *series).agg(
        F.avg("daily_return").alias("avg_daily_return"),
        F.avg("daily_volatility").alias("avg_daily_volatility"),
        F.max("high").alias("weekly_high"),
        F.min("low").alias("weekly_low"),
        F.sum("volume").alias("weekly_volume"),
        F.count(F.lit(1)).alias("trading_days"),
        # Scalar min_by/max_by keep the aggregate hash-based.  Should the
        # boundary date repeat, every tied row carries a count above one.
        F.min_by("open", "date").alias("_first_open"),
        F.min_by("_bars_that_day", "date").alias("_first_bars"),
        F.max_by("close", "date").alias("_last_close"),
        F.max_by("_bars_that_day", "date").alias("_last_bars"),
    )
    repeated = (F.col("_first_bars") > 1) | (F.col("_last_bars") > 1)
    message = F.concat(
        F.lit("repeated bar on a week boundary: symbol="),
        F.col("symbol"),
        F.lit(" week_starting="),
        F.col("week_starting").cast("string"),
    )
    # As a filter, the check also runs for readers that need few columns.
    unique = F.when(repeated, F.raise_error(message).cast("boolean")).otherwise(True)
    weeks = weeks.where(unique).withColumns(
        {"week_open": F.col("_first_open"), "week_close": F.col("_last_close")}
    )
    weeks = weeks.withColumn(
        "weekly_return",
        round_half_away(
            safe_div(F.col("week_close") - F.col("week_open"), F.col("week_open")) * 100
        ),
    )
    weeks = weeks.select(*WEEKLY_COLUMNS)
    if not ordered:
        return weeks
    return newest_week_first(weeks)


def newest_week_first(weeks: DataFrame) -> DataFrame:
    return weeks.orderBy(F.col("week_starting").desc(), F.col("symbol").asc())


def weekly_from_bars(
    bars: DataFrame, first_day: str = "sunday", ordered: bool = True
) -> DataFrame:
    """Weekly summary straight from raw or staging bars."""
    return weekly_summary(_sliced_daily_metrics(bars, first_day), first_day, ordered)


def rolling_volatility(daily: DataFrame, n: int = 20) -> DataFrame:
    """Per bar, the sample standard deviation of daily returns over the last ``n`` bars.

    A missing return takes a place in the window but is not counted.
    """
    recent = series_window().rowsBetween(1 - n, 0)
    returns = F.count("daily_return").over(recent)
    dated = daily.where("symbol IS NOT NULL AND date IS NOT NULL").select("symbol", "date", "daily_return")
    found = in_slices(dated, before=n - 1).select(
        "*",
        returns.alias("returns"),
        F.when(returns >= 2, F.stddev_samp("daily_return").over(recent)).alias("volatility"),
    )
    return own_bars(found).drop(SLICE)


def relative_return(weekly: DataFrame, benchmark: str | None) -> DataFrame:
    """Weekly returns beside the benchmark's return of the same week, in percentage points."""
    index = weekly.where(F.col("symbol") == F.lit(benchmark)).select(
        "week_starting", F.col("weekly_return").alias("benchmark_return")
    )
    return weekly.join(index, "week_starting", "left").select(
        "week_starting",
        "symbol",
        "weekly_return",
        "benchmark_return",
        round_half_away(F.col("weekly_return") - F.col("benchmark_return")).alias("relative_return"),
    )


__all__ = [
    "DAILY_COLUMNS",
    "daily_metrics",
    "day_direction",
    "staging_bars",
    "newest_week_first",
    "relative_return",
    "rolling_volatility",
    "weekly_from_bars",
    "weekly_summary",
]
