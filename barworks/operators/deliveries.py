"""What deliveries say about each other: returns on adjusted closes, and changes a merge would make."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.expressions import nan_to_null, round_half_away, safe_div
from barworks.sources.feeds import conform_feed

COMPARED = ["open", "high", "low", "close", "volume"]


def adjusted_daily_returns(feed: DataFrame, deliveries: DataFrame, symbols: DataFrame) -> DataFrame:
    """Daily returns in percent that include dividends and splits.

    Adjusted closes are adjusted as of their delivery, so a return compares two
    rows of one delivery.  Of the deliveries that give a bar a return, the one
    that landed last counts.
    """
    rows = conform_feed(feed, symbols).where("date IS NOT NULL")
    series = Window.partitionBy("delivery_id", "symbol").orderBy("date", "row_num")
    before = F.lag("adj_close").over(series)
    rows = rows.select(
        "symbol",
        "date",
        F.lag("date").over(series).alias("previous_date"),
        round_half_away(safe_div(F.col("adj_close") - before, before) * 100).alias("adjusted_return"),
        "delivery_id",
    ).where("adjusted_return IS NOT NULL")
    landed = deliveries.select("delivery_id", "delivered_at")
    newest = F.max_by(F.struct("previous_date", "adjusted_return", "delivery_id"), F.struct("delivered_at", "delivery_id"))
    return rows.join(landed, "delivery_id", "left").groupBy("symbol", "date").agg(newest.alias("bar")).select("symbol", "date", "bar.*")


def merge_changes(raw: DataFrame, current: DataFrame) -> DataFrame:
    """The bars that merging ``current`` (one per symbol and date) into ``raw`` inserts or changes.

    ``change`` is 'inserted' for a new bar, 'collapsed' where it replaces several
    and 'corrected' where it differs from the one it replaces, in the columns
    ``changed_columns``.  NaN counts as NULL; adjusted closes and load stamps
    don't count.
    """
    old = raw.select("symbol", "date", *(nan_to_null(F.col(c)).alias(c) if c != "volume" else F.col(c) for c in COMPARED))
    old = old.groupBy("symbol", "date").agg(F.count("*").alias("bars"), F.any_value(F.struct(*COMPARED)).alias("old"))
    both = current.join(old, ["symbol", "date"], "left")
    differing = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), c) for c in COMPARED)))
    change = F.when(F.col("bars").isNull(), "inserted").when(F.col("bars") > 1, "collapsed").when(F.size(differing) > 0, "corrected")
    corrected = F.col("change") == "corrected"
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "symbol",
        "date",
        "change",
        F.when(corrected, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.when(corrected, F.col("old.close")).alias("old_close"),
        *COMPARED,
        "delivery_id",
    )
