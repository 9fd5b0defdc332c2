"""Raw-history maintenance: merge deliveries and find corrections.

Vendors re-deliver the same (symbol, trading day) in later runs, sometimes
with corrected values.  The merge keeps, per key, the bar from the newest
delivery (latest ``delivered_at``, ties to the greater ``delivery_id``).
``max_by`` aggregates partially on the map side, so a bar delivered by every
run collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.schemas import RAW_COLUMNS
from barworks.sources.feeds import conform_feed, utc_date

BAR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
VERSION_VALUES = ["open", "high", "low", "close", "volume"]


def feed_versions(feed: DataFrame, deliveries: DataFrame, symbols: DataFrame) -> DataFrame:
    """Conformed vendor rows with their delivery's landing time, keys present.

    Copies of re-landed files stay: neither the newest bar nor a count of
    distinct versions changes with them.
    """
    landed = deliveries.select("delivery_id", "delivered_at")
    rows = conform_feed(feed, symbols, distinct=False).join(landed, "delivery_id", "left")
    return rows.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())


def current_feed_bars(versions: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the newest delivery's values and its delivery_id."""
    newest = F.max_by(
        F.struct(*[F.col(c) for c in BAR_VALUES + ["delivery_id"]]),
        F.struct("delivered_at", "delivery_id"),
    )
    return (
        versions.groupBy("symbol", "date")
        .agg(newest.alias("bar"))
        .select("symbol", "date", *[F.col(f"bar.{c}").alias(c) for c in BAR_VALUES + ["delivery_id"]])
    )


def upsert_raw(raw: DataFrame, current: DataFrame, clock: Column) -> DataFrame:
    """Raw rows whose key has no feed bar stay as they are; feed bars replace or add.

    Every raw row sharing a replaced key gives way to the single feed bar.
    Rows with a NULL key never match and are kept.  Deterministic, so a rerun
    with the same inputs gives the same table.
    """
    spark = raw.sparkSession
    kept = raw.join(current.select("symbol", "date"), ["symbol", "date"], "left_anti")
    fresh = current.withColumns(
        {"load_timestamp": clock, "load_date": utc_date(clock, spark)}
    )
    return kept.select(*RAW_COLUMNS).unionByName(fresh.select(*RAW_COLUMNS))


def delivery_corrections(versions: DataFrame) -> DataFrame:
    """(symbol, date) keys delivered with at least two distinct value tuples.

    A version is (open, high, low, close, volume) with NULL equal to NULL;
    adj_close is ignored because back-adjustment changes it by design.

    Distinct counts hold every delivery of a bar in memory, so they are taken
    only for bars of which some value differs; ranges tell which these are.
    """
    ranges = [f(c).alias(f"{name}_{c}") for c in VERSION_VALUES for name, f in (("least", F.min), ("most", F.max), ("filled", F.count))]
    differs = [f"least_{c} <> most_{c} OR filled_{c} BETWEEN 1 AND copies - 1" for c in VERSION_VALUES]
    bars = versions.groupBy("symbol", "date").agg(F.count("*").alias("copies"), *ranges)
    changed = bars.where(" OR ".join(differs)).select("symbol", "date")
    version = F.struct(*[F.col(c) for c in VERSION_VALUES])
    return (
        versions.join(changed, ["symbol", "date"], "left_semi")
        .groupBy("symbol", "date")
        .agg(
            F.count_distinct("delivery_id").alias("deliveries"),
            F.count_distinct(version).alias("versions"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
        )
        .where(F.col("versions") >= 2)
    )
