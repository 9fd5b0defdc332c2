"""Per-run load reports built from landed vendor rows.

A run's loaded rows are the distinct vendor rows of its 'ok' deliveries.
Every report first aggregates rows per delivery (one shuffle of the feed,
hash-partitioned by delivery, which also serves the de-duplication), and only
those per-delivery partial results meet the deliveries table and roll up to
runs.  A ticker that recurs in every run is spread over many deliveries, so
no single key concentrates the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.expressions import round_half_away
from barworks.operators.quality import validation_counts


def vendor_rows_by_delivery(feed: DataFrame) -> DataFrame:
    """Distinct vendor rows, hash-partitioned by delivery.

    One exchange serves both the de-duplication on (delivery_id, row_num) and
    any later grouping that starts with delivery_id.
    """
    return feed.repartition("delivery_id").dropDuplicates(["delivery_id", "row_num"])


def delivery_symbol_stats(feed: DataFrame) -> DataFrame:
    """Per (delivery, symbol tag): row count and validation counts.

    The date a row would load with comes from ``bar_ts``, so a missing
    ``bar_ts`` is a missing date.
    """
    rows = vendor_rows_by_delivery(feed)
    return rows.groupBy("delivery_id", "symbol").agg(
        F.count(F.lit(1)).alias("rows"), *validation_counts(rows, date_col="bar_ts")
    )


def run_symbol_stats(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Per (run, delivery, symbol) stats of 'ok' deliveries."""
    ok = deliveries.where(F.col("status") == "ok").select("delivery_id", "run_id")
    return delivery_symbol_stats(feed).join(ok, "delivery_id")


def load_summary(load_runs: DataFrame, deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """One load report per run: rows, sorted loaded symbols, symbol count, mean rows."""
    per_run = run_symbol_stats(deliveries, feed).groupBy("run_id").agg(
        F.sum("rows").alias("rows_loaded"),
        F.array_sort(F.collect_set("symbol")).alias("_symbols"),
    )
    report = load_runs.join(per_run, "run_id", "left")
    rows_loaded = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long")
    symbol_count = F.coalesce(F.size("_symbols"), F.lit(0)).cast("long")
    return report.select(
        "run_id",
        F.col("started_at").alias("load_time"),
        rows_loaded.alias("rows_loaded"),
        F.coalesce(F.array_join("_symbols", ","), F.lit("")).alias("symbols_loaded"),
        symbol_count.alias("symbol_count"),
        round_half_away(F.try_divide(rows_loaded, symbol_count), 1).alias(
            "mean_rows_per_symbol"
        ),
        (rows_loaded == 0).alias("failed"),
        "target",
    )


def load_validation_report(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Warn-only validation counts per run that loaded rows."""
    return run_symbol_stats(deliveries, feed).groupBy("run_id").agg(
        *[
            F.sum(c).cast("long").alias(c)
            for c in ("negative_prices", "inconsistent_hl", "missing_values")
        ]
    )


def rows_per_symbol_by_run(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows loaded per symbol in each run (a repeated ticker counts both deliveries)."""
    return (
        run_symbol_stats(deliveries, feed)
        .groupBy("run_id", "symbol")
        .agg(F.sum("rows").cast("long").alias("rows"))
    )


def approx_symbols_per_run(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Exact loaded rows and a mergeable sketch estimate of distinct symbols per run."""
    return run_symbol_stats(deliveries, feed).groupBy("run_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("symbol", 12)).alias("approx_symbols"),
    )


def loaded_run_symbols(deliveries: DataFrame, feed: DataFrame) -> DataFrame:
    """Distinct (run_id, symbol) pairs that loaded at least one row."""
    return run_symbol_stats(deliveries, feed).select("run_id", "symbol").distinct()


def history_loss_on_replace(
    load_runs: DataFrame, deliveries: DataFrame, feed: DataFrame
) -> DataFrame:
    """Symbols the previous loading run of a target had and this run dropped.

    Runs that loaded nothing replace nothing and are skipped.
    """
    loaded = loaded_run_symbols(deliveries, feed)
    runs = load_runs.join(loaded.select("run_id").distinct(), "run_id", "left_semi")
    order = Window.partitionBy("target").orderBy("started_at", "run_id")
    pairs = runs.select(
        "run_id", F.lag("run_id").over(order).alias("previous_run_id")
    ).where(F.col("previous_run_id").isNotNull())
    previous = loaded.withColumnRenamed("run_id", "previous_run_id")
    return (
        pairs.join(previous, "previous_run_id")
        .join(loaded, ["run_id", "symbol"], "left_anti")
        .select("run_id", "previous_run_id", "symbol")
    )
