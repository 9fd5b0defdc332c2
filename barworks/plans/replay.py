"""Replay load runs in start order against their targets, resumably.

Every run that loads rows replaces its target's raw table.  The replay writes
each run's replacement table as a partition ``target=/run_id=`` of one output
folder (dynamic partition overwrite, so a retried chunk rewrites only its own
partitions), in chunks of runs taken in start order.  After each chunk the
finished run ids are appended to a progress table; a restarted replay skips
them and resumes with the next run.  Each target's final table is the
partition of its last run that loaded rows.

Every chunk reads the landed rows once, so chunks grow with the number of runs
and there are never more than ``MOST_CHUNKS`` of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from barworks.plans.refresh import Sources
from barworks.schemas import RAW_BARS, RAW_COLUMNS
from barworks.sources.feeds import conform_feed, utc_date

MOST_CHUNKS = 8
REPLAY_COLUMNS = ["target", "run_id", *RAW_COLUMNS]
TABLES_SCHEMA = T.StructType(
    list(RAW_BARS.fields)
    + [T.StructField("target", T.StringType()), T.StructField("run_id", T.LongType())]
)


def _finished_runs(spark: SparkSession, progress: str) -> set[int]:
    try:
        return {r[0] for r in spark.read.parquet(progress).select("run_id").collect()}
    except AnalysisException:
        return set()


def chunk_rows(sources: Sources, run_ids: list[int]) -> DataFrame:
    """Raw-table rows of the given runs, each stamped with its run's start."""
    spark = sources.feed.sparkSession
    runs = sources.load_runs.where(F.col("run_id").isin(run_ids)).select(
        "run_id", "target", F.col("started_at").alias("_clock")
    )
    ok = sources.deliveries.where(
        (F.col("status") == "ok") & F.col("run_id").isin(run_ids)
    ).select("delivery_id", "run_id")
    ok = ok.join(runs, "run_id")
    feed = sources.feed.join(ok.select("delivery_id"), "delivery_id", "left_semi")
    rows = conform_feed(feed, sources.symbols).join(ok, "delivery_id")
    return rows.withColumns(
        {"load_timestamp": F.col("_clock"), "load_date": utc_date(F.col("_clock"), spark)}
    ).select(*REPLAY_COLUMNS)


def replay_runs(sources: Sources, out_root: str, runs_per_chunk: int = 50) -> DataFrame:
    """Replay all runs; return each target's final table with the run that wrote it.

    A chunk holds ``runs_per_chunk`` runs, or more where that would make over
    ``MOST_CHUNKS`` chunks.
    """
    spark = sources.feed.sparkSession
    tables = f"{out_root}/tables"
    progress = f"{out_root}/_progress"
    ordered = [
        r["run_id"]
        for r in sources.load_runs.select("run_id", "started_at")
        .orderBy("started_at", "run_id")
        .collect()
    ]
    done = _finished_runs(spark, progress)
    pending = [r for r in ordered if r not in done]
    size = max(runs_per_chunk, math.ceil(len(pending) / MOST_CHUNKS))
    for i in range(0, len(pending), size):
        chunk = pending[i : i + size]
        (
            chunk_rows(sources, chunk)
            .hint("rebalance", "target", "run_id")  # a run's rows meet, so its table is few files
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("target", "run_id")
            .parquet(tables)
        )
        spark.createDataFrame([(r,) for r in chunk], "run_id long").write.mode("append").parquet(
            progress
        )
    return final_tables(spark, sources.load_runs, tables)


def final_tables(spark: SparkSession, load_runs: DataFrame, tables: str) -> DataFrame:
    """Per target, the rows written by its last run (by start, then id) that loaded rows."""
    try:
        written = spark.read.schema(TABLES_SCHEMA).parquet(tables)
    except AnalysisException:
        return spark.createDataFrame([], TABLES_SCHEMA).select(*REPLAY_COLUMNS)
    loaded = written.select("target", "run_id").distinct()
    order = Window.partitionBy("target").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    last = (
        loaded.join(load_runs.select("run_id", "started_at"), "run_id")
        .withColumn("_pos", F.row_number().over(order))
        .where(F.col("_pos") == 1)
        .select("target", "run_id")
    )
    return written.join(last, ["target", "run_id"], "left_semi").select(
        *REPLAY_COLUMNS
    )
