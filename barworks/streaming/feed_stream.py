"""Landed vendor rows as a stream: current bars, load monitoring, live daily and weekly.

The landing stream copies new feed files, read with an explicit schema, into a
log of vendor rows.  Each batch has a folder of its own there, named by its batch
id, so a batch retried after a failure replaces its own rows; with the checkpoint
this makes restarts lossless and free of double counts.

Which delivery of a bar counts is decided when the log is read, by the delivery
records known then: a record may land after its rows.  Daily and weekly layers
are kept per symbol and computed again only for symbols whose bars changed.

A table that is a single file may be replaced by a fuller one under the same
name.  The file source would skip it as known, so each version of such a file
has folders of its own.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.history import current_feed_bars, feed_versions
from barworks.operators.marts import daily_metrics, weekly_summary
from barworks.operators.quality import validation_counts
from barworks.plans.by_symbol import refresh_by_symbol
from barworks.schemas import FEED_BARS
from barworks.session import checkpoint_dir



@dataclass
class StreamFolders:
    """Where one stream keeps its checkpoint and its output logs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def bars(self) -> str:
        return f"{self.root}/bars"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily"

    @property
    def weekly(self) -> str:
        return f"{self.root}/weekly"

    @property
    def monitor(self) -> str:
        return f"{self.root}/monitor"


def default_folders(spark: SparkSession, name: str, source: str) -> StreamFolders:
    """A stable folder per (stream, source) in the shared checkpoint area, so a
    rerun resumes from its checkpoint instead of starting over."""
    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    return StreamFolders(f"{checkpoint_dir(spark)}/streams/{name}-{tag}")


def table_files(spark: SparkSession, base_dir: str, table: str) -> tuple[str, str, str]:
    """The folder and file pattern to watch for ``table``, be it one file or a folder of files.

    For one file, the third value names its present version; else it is empty.
    """
    name = f"{table}.parquet"
    path = f"{base_dir.rstrip('/')}/{name}"
    file = spark.read.parquet(path).select("_metadata.*").first()
    if file is None or file["file_path"].endswith(f"/{name}"):
        version = "" if file is None else f"{file['file_modification_time']} {file['file_size']}"
        return base_dir, name, hashlib.md5(version.encode()).hexdigest()[:12]
    return path, "*.parquet", ""


def read_feed_stream(
    spark: SparkSession, folder: str, file_pattern: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Landed feed files in ``folder`` matching ``file_pattern``, read with the feed schema."""
    reader = spark.readStream.schema(FEED_BARS).option("pathGlobFilter", file_pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _latest_per_key(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    row = F.struct(*[F.col(c) for c in columns])
    return log.groupBy(*keys).agg(F.max_by(row, "batch_id").alias("r")).select("r.*")


def current_bars(spark: SparkSession, folders: StreamFolders, deliveries: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per (symbol, date) of the log: the values of the delivery that landed last."""
    log = spark.read.schema(FEED_BARS).parquet(folders.bars)
    return current_feed_bars(feed_versions(log, deliveries, symbols))


def current_daily(bars: DataFrame, folders: StreamFolders) -> DataFrame:
    return refresh_by_symbol(folders.daily, bars, daily_metrics)


def current_weekly(bars: DataFrame, folders: StreamFolders) -> DataFrame:
    return refresh_by_symbol(folders.weekly, bars, lambda rows: weekly_summary(daily_metrics(rows), ordered=False))


def run_landing_stream(
    spark: SparkSession,
    feed_path: str,
    folders: StreamFolders,
    file_pattern: str = "*.parquet",
    max_files: int | None = None,
) -> None:
    """Log the rows of every landed file not yet seen, then stop (``availableNow``)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folders.bars}/batch_id={batch_id}")

    query = (
        read_feed_stream(spark, feed_path, file_pattern, max_files)
        .writeStream.option("checkpointLocation", folders.checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def monitor_stream(feed: DataFrame) -> DataFrame:
    """Running counts of each delivery's distinct vendor rows and validation faults.

    Re-landed copies are dropped by (delivery_id, row_num) in the state store,
    so a restart never counts a row twice.
    """
    rows = feed.dropDuplicates(["delivery_id", "row_num"])
    return rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("rows"), *validation_counts(rows, date_col="bar_ts")
    )


def run_monitor_stream(
    spark: SparkSession,
    feed_path: str,
    folders: StreamFolders,
    file_pattern: str = "*.parquet",
    max_files: int | None = None,
) -> None:
    feed = read_feed_stream(spark, feed_path, file_pattern, max_files)
    counts = monitor_stream(feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folders.monitor}/batch_id={batch_id}")

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_monitor(spark: SparkSession, folders: StreamFolders, deliveries: DataFrame) -> DataFrame:
    """The counts of each run, by the delivery records known now."""
    counts = ["rows", "negative_prices", "inconsistent_hl", "missing_values"]
    latest = _latest_per_key(spark.read.parquet(folders.monitor), ["delivery_id"], ["delivery_id", *counts])
    runs = deliveries.where(F.col("status") == "ok").select("delivery_id", "run_id")
    return latest.join(runs, "delivery_id").groupBy("run_id").agg(*(F.sum(c).alias(c) for c in counts))


__all__ = [
    "StreamFolders",
    "current_bars",
    "current_daily",
    "current_monitor",
    "current_weekly",
    "default_folders",
    "run_monitor_stream",
    "run_landing_stream",
    "table_files",
]
