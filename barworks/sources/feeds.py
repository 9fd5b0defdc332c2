"""Landed vendor files: de-duplication, column maps and conforming to the raw schema.

A landed file is one delivery; ``feed_bars`` holds its rows tagged with the
delivery and their position.  A file that landed twice repeats every row with
the same ``(delivery_id, row_num)``, so that pair identifies a vendor row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.expressions import nan_to_null, split_symbol_list
from barworks.session import session_time_zone

# Vendor file columns kept at ingest, and the raw column each becomes.
FEED_COLUMN_MAP = {
    "Date": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Adj Close": "adj_close",
}

CONFORMED_COLUMNS = [
    "delivery_id",
    "row_num",
    "date",
    "symbol",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
]


def distinct_vendor_rows(feed: DataFrame) -> DataFrame:
    """One row per ``(delivery_id, row_num)``; re-landed copies collapse.

    Copies agree in ``symbol``; with that text in the key, Spark can hash the
    rows and need not sort them.
    """
    return feed.dropDuplicates(["delivery_id", "row_num", "symbol"])


def local_date(ts: Column, tz: Column, spark: SparkSession) -> Column:
    """Calendar date of instant ``ts`` in the IANA zone ``tz``."""
    wall_clock = ts.cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.lit(session_time_zone(spark)), tz, wall_clock))


def utc_date(ts: Column, spark: SparkSession) -> Column:
    return local_date(ts, F.lit("UTC"), spark)


def conform_feed(feed: DataFrame, symbols: DataFrame, distinct: bool = True) -> DataFrame:
    """Vendor rows in the typed raw layout with the exchange-local trading date.

    NaN prices become NULL; dividends and splits are dropped; ``adj_close``
    stays NULL where the file had no such column.  ``distinct=False`` keeps the
    copies of re-landed files, for callers whose result they cannot change.
    """
    spark = feed.sparkSession
    zones = symbols.groupBy("symbol").agg(F.min("tz").alias("tz"))
    rows = distinct_vendor_rows(feed) if distinct else feed
    rows = rows.join(zones, "symbol", "left")
    return rows.select(
        "delivery_id",
        "row_num",
        local_date(F.col("bar_ts"), F.col("tz"), spark).alias("date"),
        "symbol",
        *[nan_to_null(F.col(c)).alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        "volume",
    )


def feed_column_map(deliveries: DataFrame) -> DataFrame:
    """For each 'ok' delivery, the header columns kept and the raw column each becomes.

    A repeated kept name is mapped at its first position only.
    """
    mapping = F.create_map(*[F.lit(x) for kv in FEED_COLUMN_MAP.items() for x in kv])
    entries = deliveries.where(F.col("status") == "ok").select(
        "delivery_id", "header", F.posexplode("header").alias("pos", "source_name")
    )
    return entries.where(
        mapping[F.col("source_name")].isNotNull()
        & (F.array_position("header", F.col("source_name")) == F.col("pos") + 1)
    ).select(
        "delivery_id",
        "source_name",
        mapping[F.col("source_name")].alias("target_name"),
        (F.col("pos") + 1).cast("int").alias("position"),
    )


def unique_names(names: Column) -> Column:
    """Make an array of names unique, left to right.

    A name already assigned becomes ``name.k`` for the smallest k >= 1 not yet
    assigned: ``a, a, a.1, a`` gives ``a, a.1, a.1.1, a.2``.  k never exceeds
    the array length, so the search range is bounded.
    """
    limit = F.size(names) + 1

    def step(assigned: Column, name: Column) -> Column:
        free = F.filter(
            F.sequence(F.lit(1), limit),
            lambda k: ~F.array_contains(assigned, F.concat(name, F.lit("."), k.cast("string"))),
        )
        renamed = F.concat(name, F.lit("."), F.element_at(free, 1).cast("string"))
        chosen = F.when(F.array_contains(assigned, name), renamed).otherwise(name)
        return F.concat(assigned, F.array(chosen))

    return F.aggregate(names, F.array().cast("array<string>"), step)


def unique_column_names(deliveries: DataFrame) -> DataFrame:
    """One row per header entry with its de-duplicated name."""
    with_unique = deliveries.where(F.size("header") > 0).select(
        "delivery_id", "header", unique_names(F.col("header")).alias("unique")
    )
    return with_unique.select(
        "delivery_id",
        F.posexplode(F.arrays_zip("header", "unique")).alias("pos", "pair"),
    ).select(
        "delivery_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("pair.header").alias("name"),
        F.col("pair.unique").alias("unique_name"),
    )


def requested_symbols(load_runs: DataFrame) -> DataFrame:
    """Each run's request list split on ',' into trimmed items, in order from 1."""
    runs = load_runs.where(
        F.col("symbols_requested").isNotNull() & (F.length("symbols_requested") > 0)
    )
    return runs.select(
        "run_id",
        F.posexplode(split_symbol_list(F.col("symbols_requested"))).alias("pos", "symbol"),
    ).select("run_id", (F.col("pos") + 1).cast("int").alias("position"), "symbol")


def skipped_symbols(deliveries: DataFrame) -> DataFrame:
    """Requested items that loaded nothing: every delivery not 'ok'."""
    return deliveries.where(F.col("status") != "ok").select(
        "run_id", "delivery_id", "symbol", "status"
    )
