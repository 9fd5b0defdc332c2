"""Train/test split, holdout error metrics, model ranking and forecast deltas.

The split ranks each symbol's feature rows by a seeded MD5 of the row key, so
it is reproducible across engines and independent of partitioning.  Metrics
are built-in aggregates; R squared is 1 - SSE/SST (which can be negative),
not squared correlation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.expressions import decimal_lit, safe_div
from barworks.schemas import FEATURE_COLUMNS
from barworks.session import cut_lineage

DEFAULT_SEED = 42
DEFAULT_TEST_SHARE = 0.2
METRIC_COLUMNS = ["symbol", "count", "mae", "mse", "rmse", "mean_error", "r2"]


def split_key(seed: int) -> Column:
    """Lower-case hex MD5 of ``seed|symbol|yyyy-MM-dd``."""
    return F.md5(
        F.concat_ws(
            "|", F.lit(str(seed)), F.col("symbol"), F.date_format("date", "yyyy-MM-dd")
        )
    )


def with_split(
    features: DataFrame, seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE
) -> DataFrame:
    """Add ``is_test`` to each feature row of symbols with at least two rows.

    Per symbol, rows ranked by the split key (ties by date) up to
    ceil(test_share * n) are test rows; the share is an exact decimal.
    """
    by_symbol = Window.partitionBy("symbol")
    ranked = features.withColumns(
        {
            "_n": F.count(F.lit(1)).over(by_symbol),
            "_rank": F.row_number().over(
                by_symbol.orderBy(split_key(seed), F.col("date"))
            ),
        }
    )
    test_rows = F.ceil(F.col("_n") * decimal_lit(test_share))
    return (
        ranked.where(F.col("_n") >= 2)
        .withColumn("is_test", F.col("_rank") <= test_rows)
        .drop("_n", "_rank")
    )


def train_test_split(
    features: DataFrame, seed: int = DEFAULT_SEED, test_share: float = DEFAULT_TEST_SHARE
) -> DataFrame:
    return with_split(features, seed, test_share).select("symbol", "date", "is_test")


def persistence_holdout(split: DataFrame) -> DataFrame:
    """Test rows scored by the previous-close predictor."""
    return split.where("is_test").select(
        "symbol",
        "date",
        F.col("close").alias("actual"),
        F.col("prev_close_1").alias("predicted"),
        (F.col("prev_close_1") - F.col("close")).alias("error"),
    )


def _metric_values(agg, actual: str = "actual", error: str = "error") -> dict[str, Column]:
    e = F.col(error)
    n = agg(F.count(F.lit(1)))
    sse = agg(F.sum(e * e))
    sst = agg(F.var_pop(actual)) * n
    mse = agg(F.avg(e * e))
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - safe_div(sse, sst))
    )
    return {
        "count": n,
        "mae": agg(F.avg(F.abs(e))),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mean_error": agg(F.avg(e)),
        "r2": r2,
    }


def error_metrics(holdout: DataFrame) -> DataFrame:
    """Per symbol: count, MAE, MSE, RMSE, mean error and R squared."""
    values = _metric_values(lambda c: c)
    return holdout.groupBy("symbol").agg(
        *[v.alias(k) for k, v in values.items()]
    )


def with_symbol_metrics(holdout: DataFrame) -> DataFrame:
    """Attach each symbol's MAE, RMSE and R squared to its holdout rows.

    Window aggregates over the symbol partition the holdout already has, so no
    join and no extra shuffle is needed.
    """
    by_symbol = Window.partitionBy("symbol")
    values = _metric_values(lambda c: c.over(by_symbol))
    return holdout.withColumns(
        {"mae": values["mae"], "rmse": values["rmse"], "r2": values["r2"]}
    )


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """A 1-based position in a total order, computed without a single-task sort.

    Rows are range-partitioned and sorted in place, tagged with their partition
    and position, and materialized so the tags are stable; each partition's
    offset is the running total of the partition sizes before it (one row per
    partition, so that table is small by construction).
    """
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged).withColumns(
        {
            "_part": F.shiftright(F.col("_row_id"), 33),
            "_pos": F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1)),
        }
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
        .drop("_row_id", "_part", "_pos", "_offset")
    )


def model_ranking(metrics: DataFrame) -> DataFrame:
    """Symbols by RMSE, lowest first, NULL last, ties by symbol; rank from 1."""
    order = [F.col("rmse").asc_nulls_last(), F.col("symbol").asc()]
    ranked = global_rank(metrics.select("symbol", "rmse"), order)
    return ranked.select(F.col("rank").cast("long").alias("rank"), "symbol", "rmse")


def forecast_deltas(latest: DataFrame, predicted: Column | None = None) -> DataFrame:
    """Change and percent change of a prediction against each latest close.

    Without a model the previous close stands in as the prediction.
    """
    pred = predicted if predicted is not None else F.col("prev_close_1")
    out = latest.select(
        "symbol",
        F.col("date").alias("last_date"),
        F.col("close").alias("last_close"),
        pred.alias("predicted_close"),
    )
    return out.withColumns(
        {
            "predicted_change": F.col("predicted_close") - F.col("last_close"),
            "predicted_pct": safe_div(
                F.col("predicted_close") - F.col("last_close"), F.col("last_close")
            )
            * 100,
        }
    )


__all__ = [
    "FEATURE_COLUMNS",
    "METRIC_COLUMNS",
    "error_metrics",
    "forecast_deltas",
    "global_rank",
    "model_ranking",
    "persistence_holdout",
    "train_test_split",
    "with_split",
    "with_symbol_metrics",
]
