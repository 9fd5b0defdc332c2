"""Daily load and refresh jobs: ingest a run, publish the layers, check keys, replay.

Ingest replaces the whole raw table.  The new version is written first with
an observed row count; only a non-empty load re-points the table, so an empty
or failed load leaves the previous table in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barworks.operators.marts import daily_metrics, staging_bars, weekly_summary
from barworks.operators.quality import enforce_key_checks, null_key_counts, validation_counts
from barworks.schemas import RAW_COLUMNS, STAGING_COLUMNS
from barworks.sources.feeds import (
    conform_feed,
    skipped_symbols,
    utc_date,
)
from barworks.sources.sinks import new_version_folder, point_table, publish_view, replace_table


class EmptyLoadError(ValueError):
    """The run retrieved no rows; nothing was written."""


@dataclass
class LoadResult:
    table: DataFrame
    report: DataFrame
    skipped: DataFrame
    location: str
    target: str


@dataclass
class Sources:
    """The landed inputs of the load jobs."""

    load_runs: DataFrame
    deliveries: DataFrame
    feed: DataFrame
    symbols: DataFrame


def _run_info(sources: Sources, run_id: int) -> tuple[int, str]:
    """The run's start (epoch microseconds) and its target table name."""
    rows = (
        sources.load_runs.where(F.col("run_id") == run_id)
        .select(F.unix_micros("started_at").alias("us"), "target")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise KeyError(f"run {run_id} not found exactly once in load_runs")
    return rows[0]["us"], rows[0]["target"]


def _run_feed(sources: Sources, run_id: int) -> DataFrame:
    """Feed rows of the run's 'ok' deliveries; the scan skips files outside their id range."""
    ids = sources.deliveries.where(
        (F.col("run_id") == run_id) & (F.col("status") == "ok")
    ).select("delivery_id")
    first, last = ids.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    return sources.feed.where(F.col("delivery_id").between(first, last)).join(
        ids, "delivery_id", "left_semi"
    )


def stamp(bars: DataFrame, clock: F.Column) -> DataFrame:
    """One load_timestamp (and its UTC date) for the whole batch."""
    spark = bars.sparkSession
    return bars.withColumns(
        {"load_timestamp": clock, "load_date": utc_date(clock, spark)}
    ).select(*RAW_COLUMNS)


def ingest_load_run(
    sources: Sources,
    run_id: int,
    clock_us: int | None = None,
    target: str | None = None,
    root: str | None = None,
) -> LoadResult:
    """Load one run into its raw table, replacing it, and report the load.

    Raises :class:`EmptyLoadError` when the run yields no rows; the previous
    table then stays as it was.
    """
    loaded = write_load(sources, run_id, clock_us, target, root)
    point_table(loaded.table.sparkSession, loaded.target, loaded.location)
    return loaded


def write_load(
    sources: Sources,
    run_id: int,
    clock_us: int | None = None,
    target: str | None = None,
    root: str | None = None,
) -> LoadResult:
    """Write the raw table that one run loads as a new version, not yet published."""
    started_us, run_target = _run_info(sources, run_id)
    target = target or run_target
    clock_value = clock_us if clock_us is not None else started_us
    clock = F.timestamp_micros(F.lit(clock_value))
    bars = stamp(conform_feed(_run_feed(sources, run_id), sources.symbols), clock)
    spark = bars.sparkSession
    if bars.isEmpty():
        raise EmptyLoadError(f"run {run_id} retrieved no rows; {target} left unchanged")

    seen = Observation("load")
    observed = bars.observe(
        seen,
        F.count(F.lit(1)).alias("rows_loaded"),
        F.array_join(F.array_sort(F.collect_set("symbol")), ",").alias("symbols_loaded"),
        *validation_counts(bars),
    )
    folder = new_version_folder(spark, target, root)
    observed.write.mode("overwrite").parquet(folder)
    metrics = seen.get

    report = spark.createDataFrame(
        [
            (
                run_id,
                int(metrics["rows_loaded"]),
                metrics["symbols_loaded"] or "",
                target,
                (
                    int(metrics["negative_prices"]),
                    int(metrics["inconsistent_hl"]),
                    int(metrics["missing_values"]),
                ),
            )
        ],
        "run_id long, rows_loaded long, symbols_loaded string, target string, "
        "validation struct<negative_prices: long, inconsistent_hl: long, missing_values: long>",
    ).withColumn("load_time", F.timestamp_micros(F.lit(clock_value)))
    skipped = skipped_symbols(sources.deliveries.where(F.col("run_id") == run_id))
    return LoadResult(
        table=spark.read.parquet(folder).select(*RAW_COLUMNS),
        report=report,
        skipped=skipped,
        location=folder,
        target=target,
    )


@dataclass
class LayerNames:
    raw: str
    staging: str
    daily: str
    weekly: str

    @classmethod
    def for_target(cls, target: str) -> "LayerNames":
        db, _, _ = target.partition(".")
        base = db[: -len("_raw")] if db.endswith("_raw") else db
        return cls(
            raw=target,
            staging=f"{base}_staging.stg_stock_data",
            daily=f"{base}_marts.daily_metrics",
            weekly=f"{base}_marts.weekly_summary",
        )


def publish_layers(spark: SparkSession, names: LayerNames, root: str | None = None) -> DataFrame:
    """Publish staging (view), daily and weekly (tables) from the raw table.

    Returns the key-check report computed on the published layers.
    """
    cols = ", ".join(f"`{c}`" for c in STAGING_COLUMNS)
    publish_view(spark, names.staging, f"SELECT {cols} FROM {names.raw}")
    staging = spark.table(names.staging)
    replace_table(daily_metrics(staging), names.daily, root, sort_within=["symbol", "date"])
    daily = spark.table(names.daily)
    replace_table(weekly_summary(daily, ordered=False), names.weekly, root)
    weekly = spark.table(names.weekly)
    return null_key_counts(staging, daily, weekly)


def full_refresh(
    sources: Sources,
    run_id: int,
    clock_us: int | None = None,
    root: str | None = None,
    fail_on_check: bool = True,
) -> DataFrame:
    """Ingest one run, publish staging, daily and weekly, then run the key checks.

    Fails before writing anything on an empty load, and after publishing when
    a key check fails.
    """
    loaded = ingest_load_run(sources, run_id, clock_us, root=root)
    spark = loaded.table.sparkSession
    names = LayerNames.for_target(loaded.report.first()["target"])
    report = publish_layers(spark, names, root)
    report = spark.createDataFrame(report.collect(), report.schema)
    if fail_on_check:
        enforce_key_checks(report)
    return report


__all__ = [
    "EmptyLoadError",
    "LayerNames",
    "LoadResult",
    "Sources",
    "full_refresh",
    "ingest_load_run",
    "publish_layers",
    "write_load",
    "stamp",
    "staging_bars",
]
