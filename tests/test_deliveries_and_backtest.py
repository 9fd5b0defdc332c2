"""Adjusted returns, merge changes and the walk-forward test on small tables with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from barworks.operators import deliveries
from barworks.schemas import DELIVERIES, FEED_BARS, SYMBOLS
from tests.test_golden import bars

MONDAY = dt.date(2024, 1, 8)


def feed_rows(delivery: int, closes: list[float | None], symbol: str = "A"):
    for at, close in enumerate(closes):
        stamp = dt.datetime(2024, 1, 8 + at, tzinfo=dt.timezone.utc)
        yield (delivery, at, symbol, stamp, 1.0, 1.0, 1.0, 1.0, 1, None, None, close)


def test_adjusted_returns_compare_within_a_delivery(spark):
    feed = [*feed_rows(1, [10.0, 11.0, 12.1, 0.0]), *feed_rows(2, [5.0, 5.0, None, 7.0]), *feed_rows(3, [1.0])]
    feed += list(feed_rows(2, [5.0, 5.0, None, 7.0]))
    landed = [dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    records = [(at + 1, 1, "A", None, None, when, "ok", None, "feed-a", ["Date"]) for at, when in enumerate(landed)]
    symbols = spark.createDataFrame([("A", "X", "UTC", "USD", "a", None, None, None, False)], SYMBOLS)
    records = spark.createDataFrame(records, DELIVERIES)
    want = {
        (MONDAY + dt.timedelta(1), MONDAY, 0.0, 2),
        (MONDAY + dt.timedelta(2), MONDAY + dt.timedelta(1), 10.0, 1),
        (MONDAY + dt.timedelta(3), MONDAY + dt.timedelta(2), -100.0, 1),
    }
    table = spark.createDataFrame(feed, FEED_BARS)
    rescaled = table.withColumn("adj_close", F.expr("adj_close * IF(delivery_id = 1, 8, 1)"))
    for source in (table, rescaled):
        found = deliveries.adjusted_daily_returns(source, records, symbols)
        assert {tuple(row)[1:] for row in found.collect()} == want


def test_merge_changes_name_what_differs(spark):
    nan = float("nan")
    old = bars(spark, [("A", MONDAY, 1, 2, nan, 2, 5), ("B", MONDAY, 1, 2, 1, 2, 5), ("C", MONDAY, 1, 2, 1, 2, 5), ("C", MONDAY, 1, 2, 1, 2, 5), ("E", MONDAY, 1, 2, 1, 2, 5)])
    new = bars(spark, [("A", MONDAY, 1, 2, None, 2, 5), ("B", MONDAY, 1, 2, 1, 3, None), ("C", MONDAY, 1, 2, 1, 2, 5), ("D", MONDAY, 1, 2, 1, 2, 5)])
    found = deliveries.merge_changes(old, new.withColumn("delivery_id", F.lit(7)))
    got = {(row.symbol, row.change, tuple(row.changed_columns), row.old_close, row.close) for row in found.collect()}
    assert got == {("B", "corrected", ("close", "volume"), 2.0, 3.0), ("C", "collapsed", (), None, 2.0), ("D", "inserted", (), None, 2.0)}


def test_corrections_tell_missing_values_from_others(spark):
    from barworks.operators import history

    bars = {
        "A": [(1, 5.0, 10), (2, 5.0, 10), (2, 5.0, 10)],  # never changed, one file landed twice
        "B": [(1, 5.0, 10), (2, None, 10)],
        "C": [(1, None, None), (2, None, None)],
        "D": [(1, 5.0, 10), (2, 5.0, 11), (3, 5.0, 11)],
        "E": [(1, 0.0, 10), (2, -0.0, 10)],
    }
    rows = [(s, "2024-01-02", d, f"2024-01-0{d} 12:00:00", 1.0, close, v) for s, values in bars.items() for d, close, v in values]
    versions = spark.createDataFrame(rows, "symbol string, date string, delivery_id long, delivered_at string, open double, close double, volume long")
    versions = versions.selectExpr("*", "open AS high", "open AS low", "CAST(delivery_id AS double) AS adj_close")
    found = history.delivery_corrections(versions)
    assert {r["symbol"]: (r["deliveries"], r["versions"], r["last_delivered_at"][:10]) for r in found.collect()} == {
        "B": (2, 2, "2024-01-02"),
        "D": (3, 2, "2024-01-03"),
    }
    # Distinct counts hold every delivery of a bar, so unchanged bars are left out before them.
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
