"""Landed vendor text files, of which some may be damaged.

A delivery is a folder ``delivery_id=<id>`` with one comma-separated file: a
line of column names, then one line per bar.  A damaged file costs its own
damaged lines only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.expressions import nan_to_null
from barworks.session import settings
from barworks.sources.feeds import FEED_COLUMN_MAP, local_date

VALUES = {"open": "double", "high": "double", "low": "double", "close": "double", "adj_close": "double", "volume": "bigint"}
# Endings by which Spark's text reader knows files that it must unpack.
PACKED = ["bz2", "deflate", "gz", "lz4", "snappy", "zst"]


def read_vendor_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: its ``delivery_id`` and whole ``text``.

    There are many small files.  Spark's text reader takes three times as long to
    open one as its reader of whole files, and by default it lists folders in
    10,000 tasks, however few the task slots.
    """
    slots = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": 16 * slots}):
        reader = spark.read.option("recursiveFileLookup", True)
        plain = reader.format("binaryFile").load(folder).where(~F.col("_metadata.file_name").rlike(rf"\.({'|'.join(PACKED)})\z"))
        packed = reader.option("pathGlobFilter", f"*.{{{','.join(PACKED)}}}").schema("text string").text(folder, wholetext=True)
    files = plain.select("path", F.col("content").cast("string").alias("text")).union(packed.select("_metadata.file_path", "text"))
    delivery = F.regexp_extract("path", r"/delivery_id=(-?\d+)/[^/]*\z", 1).try_cast("bigint")
    # Otherwise each few files would become a task, and a file of the table made from them.
    return files.coalesce(16 * slots).select(delivery.alias("delivery_id"), "text")


def vendor_lines(files: DataFrame) -> DataFrame:
    """One row per line below the column names, with ``damaged`` and a damaged line's ``text``.

    A line is damaged if it has fewer fields than the file has columns, or the
    file has no line of column names.  Its values are NULL.  Columns that a file
    lacks are NULL; of columns with the same name the first counts.  ``bar_ts`` is
    the instant of the bar; other columns of ``files`` are kept.
    """
    kept = [c for c in files.columns if c != "text"]
    # A file holds one symbol's trailing window, so it is split as one value.
    lines = F.split(F.regexp_replace("text", r"[\r\n]+\z", ""), r"\r?\n")
    files = files.select(*kept, lines.alias("lines")).withColumn("header", F.split(F.col("lines")[0], ",", -1))
    files = files.withColumn("named", F.array_contains("header", "Date"))
    body = F.when(F.col("named"), F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).otherwise(F.col("lines"))
    # Places are looked up once per file, not per line.
    places = {target: F.array_position("header", F.lit(source)).cast("int") - 1 for source, target in FEED_COLUMN_MAP.items()}
    places = F.struct(*(place.alias(target) for target, place in places.items()))
    rows = files.select(*kept, "named", F.size("header").alias("width"), places.alias("places"), body.alias("body"))
    # explode() would first filter on the size of its array, splitting each file ten times over.
    rows = rows.select(*kept, "named", "width", "places", F.explode_outer("body").alias("text")).where("text IS NOT NULL")
    rows = rows.withColumn("fields", F.split("text", ",", -1)).withColumn("damaged", F.expr("NOT named OR size(fields) < width"))
    rows = rows.withColumn("fields", F.when(~F.col("damaged"), F.col("fields")))

    def field(target: str, kind: str):
        return F.get("fields", F.col(f"places.{target}")).try_cast(kind)

    return rows.select(
        *kept,
        field("date", "timestamp").alias("bar_ts"),
        *(field(name, kind).alias(name) for name, kind in VALUES.items()),
        "damaged",
        F.when(F.col("damaged"), F.col("text")).alias("text"),
    )


def vendor_bars(files: DataFrame, deliveries: DataFrame, symbols: DataFrame) -> DataFrame:
    """The lines of ``files`` as raw bars, with their delivery's symbol and the exchange-local date."""
    known = deliveries.select("delivery_id", "symbol").dropDuplicates(["delivery_id"])
    zones = symbols.groupBy("symbol").agg(F.min("tz").alias("tz"))
    # Files are far fewer than lines, so they meet their symbols first.
    lines = vendor_lines(files.join(known, "delivery_id", "left").join(zones, "symbol", "left"))
    return lines.select(
        "delivery_id",
        local_date(F.col("bar_ts"), F.col("tz"), files.sparkSession).alias("date"),
        "symbol",
        *(F.col(name) if kind == "bigint" else nan_to_null(F.col(name)).alias(name) for name, kind in VALUES.items()),
        "damaged",
        "text",
    )
