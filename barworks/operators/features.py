"""Trailing-window lag features for the per-symbol models.

The window filter runs before the lags (a bar's lags come from the filtered
series), and is pushed into the Parquet scan.  Lags are window functions over
each symbol's series, cut into slices of the calendar; bars are shuffled once,
by symbol and slice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.expressions import nan_to_null, safe_div
from barworks.operators.series import in_slices, own_bars, series_window
from barworks.schemas import FEATURE_COLUMNS, LAG_CLOSE_COLUMNS, RAW_COLUMNS

DEFAULT_DAYS = 365
LAG_COLUMNS = ["symbol", "date", "close"] + LAG_CLOSE_COLUMNS + ["volume", "prev_volume_1"]


def date_lit(value: dt.date | str) -> Column:
    return F.to_date(F.lit(str(value)))


def trailing_history(raw: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Bars dated on or after ``as_of - days`` (no upper bound), all ten columns."""
    return raw.where(F.col("date") >= F.date_sub(date_lit(as_of), days)).select(*RAW_COLUMNS)


def history_scan(raw: DataFrame, symbols: list[str], as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Bars of the listed symbols from ``as_of - days`` to ``as_of``, both included."""
    end = date_lit(as_of)
    return raw.where(
        F.col("symbol").isin(list(symbols))
        & F.col("date").between(F.date_sub(end, days), end)
    ).select(*RAW_COLUMNS)


def one_step_lags(raw: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each trailing-window bar with the previous bar's close and volume."""
    return _with_lags(trailing_history(raw, as_of, days), lags=1)


def _with_lags(bars: DataFrame, lags: int = 5, lead_close: bool = False) -> DataFrame:
    """Each bar with the ``lags`` previous closes and the previous volume, and the next close if wanted."""
    w = series_window()
    previous = {f"prev_close_{k}": F.lag("close", k).over(w) for k in range(1, lags + 1)}
    found = {**previous, "prev_volume_1": F.lag("volume", 1).over(w)}
    if lead_close:
        found["next_close"] = F.lead("close", 1).over(w)
    series = bars.select("symbol", "date", nan_to_null(F.col("close")).alias("close"), "volume")
    series = in_slices(series, before=lags, after=int(lead_close)).withColumns(found)
    following = [name for name in found if name not in previous]
    return own_bars(series).select("symbol", "date", "close", *previous, "volume", *following)


def lag_matrix(raw: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Trailing-window bars with the five previous closes and the previous volume."""
    return _with_lags(trailing_history(raw, as_of, days))


def add_change_features(lags: DataFrame) -> DataFrame:
    """Price and volume changes as unrounded fractions; NULL on a zero base."""
    return lags.withColumns(
        {
            "price_change": F.col("close") - F.col("prev_close_1"),
            "price_change_pct": safe_div(
                F.col("close") - F.col("prev_close_1"), F.col("prev_close_1")
            ),
            "volume_change_pct": safe_div(
                F.col("volume") - F.col("prev_volume_1"), F.col("prev_volume_1")
            ),
        }
    )


def prepare_features(raw: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Complete feature rows: lags present, then the change features.

    Each symbol's first five filtered rows have no full lag set and go, as
    does any row with a missing own or lagged value.
    """
    lags = lag_matrix(raw.where("symbol IS NOT NULL"), as_of, days).dropna(how="any", subset=LAG_COLUMNS)
    return add_change_features(lags).select(*FEATURE_COLUMNS)


def horizon_one_features(raw: DataFrame, as_of, days: int = DEFAULT_DAYS) -> DataFrame:
    """Features labelled with the next bar's close (no target leakage)."""
    return next_close_features(trailing_history(raw, as_of, days))


def next_close_features(bars: DataFrame) -> DataFrame:
    """Complete feature rows of all ``bars``, labelled with the next bar's close."""
    lags = _with_lags(bars.where("symbol IS NOT NULL"), lead_close=True)
    lags = lags.dropna(how="any", subset=LAG_COLUMNS + ["next_close"])
    return add_change_features(lags).select(*FEATURE_COLUMNS, "next_close")


def feature_coverage(features: DataFrame) -> DataFrame:
    """Feature row count and exact distinct symbol count."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
    )


def approx_distinct(c: Column) -> Column:
    """Distinct-count sketch estimate.

    The HLL sketch keeps exact coupons for small inputs (exact far beyond a
    hundred values) and merges partial sketches across tasks, so it never
    needs every value in one place.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, 12))


def approx_feature_coverage(features: DataFrame) -> DataFrame:
    """Exact feature row count and a sketch estimate of distinct symbols."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        approx_distinct(F.col("symbol")).alias("approx_symbols"),
    )


def latest_features(features: DataFrame) -> DataFrame:
    """Each symbol's most recent complete feature row.

    ``max_by`` aggregates partially before the shuffle, so a long series never
    has to be sorted in one task.
    """
    row = F.struct(*[F.col(c) for c in FEATURE_COLUMNS])
    return (
        features.groupBy("symbol")
        .agg(F.max_by(row, "date").alias("latest"))
        .select("latest.*")
    )


def write_features_csv(features: DataFrame, path: str) -> DataFrame:
    """Write features as delimited text with one header row and no index column.

    NULL is an empty field and an empty symbol a pair of quotes; quoted symbols
    may hold commas, quotes and line breaks.  Returns the rows read back from the
    written files with the declared types.
    """
    features = features.select(*FEATURE_COLUMNS)
    options = {
        "header": True,
        "dateFormat": "yyyy-MM-dd",
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    features.write.mode("overwrite").options(**options, nullValue="", emptyValue='""').csv(path)
    # The reader turns an empty field into this mark and only the mark into NULL, so quoted empty texts stay.
    reader = features.sparkSession.read.schema(features.schema).options(**options, nullValue="\0", multiLine=True)
    return reader.csv(path)
