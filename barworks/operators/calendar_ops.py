"""Calendar jobs over bars: trading-day flags, next trading days, gaps, staleness.

The closure rules are column expressions (``barworks.functions.calendar``),
so these jobs never join a calendar table: each row decides its own status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions import calendar as cal
from barworks.operators.features import date_lit
from barworks.operators.series import in_slices, own_bars, series_window

NEW_YORK = "XNYS"


def trading_calendar(raw: DataFrame, extras: bool = False) -> DataFrame:
    """Every calendar date from the earliest to the latest bar date, flagged.

    The span is found with one aggregate; the dates are generated from it, so
    the output grows with the span of days, not with the number of bars.
    """
    span = raw.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select("date", cal.is_trading_day(F.col("date"), extras).alias("is_trading_day"))


def next_trading_days(raw: DataFrame, extras: bool = False) -> DataFrame:
    """For each distinct bar date, the first trading day strictly after it."""
    dates = raw.where(F.col("date").isNotNull()).select("date").distinct()
    return dates.select("date", cal.next_trading_day(F.col("date"), extras).alias("next_trading_day"))


def coverage_gaps(raw: DataFrame, symbols: DataFrame, exchange: str = NEW_YORK) -> DataFrame:
    """Trading days missing between each listed symbol's first and last bar.

    Each bar looks ahead to the symbol's next bar date; the trading days
    strictly between the two are gaps.  Only gap days are generated.
    """
    listed = symbols.where(F.col("exchange") == exchange).select("symbol").distinct()
    bars = raw.where(F.col("symbol").isNotNull() & F.col("date").isNotNull()).select(
        "symbol", "date"
    )
    bars = bars.join(listed, "symbol", "left_semi")
    steps = in_slices(bars, before=0, after=1).withColumn("_next", F.lead("date").over(series_window()))
    steps = own_bars(steps).where(F.datediff("_next", "date") > 1)
    missing = steps.select(
        "symbol",
        F.explode(
            F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))
        ).alias("missing_date"),
    )
    return missing.where(cal.is_trading_day(F.col("missing_date")))


def stale_symbols(raw: DataFrame, symbols: DataFrame, as_of, exchange: str = NEW_YORK) -> DataFrame:
    """Listed symbols whose latest bar on or before ``as_of`` is behind the calendar.

    expected_date is the last trading day on or before ``as_of``; days_behind
    counts the trading days after last_date up to expected_date.
    """
    as_of_col = date_lit(as_of)
    listed = symbols.where(F.col("exchange") == exchange).select("symbol").distinct()
    latest = (
        raw.where(F.col("symbol").isNotNull() & (F.col("date") <= as_of_col))
        .groupBy("symbol")
        .agg(F.max("date").alias("last_date"))
        .join(listed, "symbol", "left_semi")
        .withColumn("expected_date", cal.last_trading_day_on_or_before(as_of_col))
        .where(F.col("last_date") < F.col("expected_date"))
    )
    behind = latest.select(
        "symbol",
        "last_date",
        "expected_date",
        F.explode(F.sequence(F.date_add("last_date", 1), F.col("expected_date"))).alias("_d"),
    ).where(cal.is_trading_day(F.col("_d")))
    return behind.groupBy("symbol", "last_date", "expected_date").agg(
        F.count(F.lit(1)).alias("days_behind")
    )


def top_weekly_movers(weekly: DataFrame, k: int = 5) -> DataFrame:
    """Per week, the ``k`` symbols with the highest weekly return.

    A row_number filter lets Spark insert a per-partition top-k limit before
    the shuffle, so a week with many symbols never sorts them all in one task.
    """
    w = Window.partitionBy("week_starting").orderBy(
        F.col("weekly_return").desc(), F.col("symbol").asc()
    )
    return (
        weekly.where(F.col("weekly_return").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("week_starting", F.col("rank").cast("int").alias("rank"), "symbol", "weekly_return")
    )
