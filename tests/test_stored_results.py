"""Jobs that keep or publish results: refreshes, joint publication, quarantine and files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barworks import jobs
from barworks.operators import features, marts
from barworks.operators.cleaning import bars_with_faults, clean_bars
from barworks.operators.history import current_feed_bars, feed_versions
from barworks.plans.by_symbol import refresh_by_symbol
from barworks.plans.refresh import EmptyLoadError
from barworks.schemas import FEATURE_COLUMNS, RAW_BARS
from barworks.sources.sinks import switch_tables, write_version
from tests.test_golden import GOLDEN, bars

DAY = dt.date(2024, 1, 8)


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_refresh_follows_every_kind_of_change(spark, scratch):
    path = f"{scratch}/refresh"
    computed = []

    def weekly(rows):
        return marts.weekly_from_bars(rows, ordered=False)

    def refresh(rows):
        def counted(part):
            computed.append(part)
            return weekly(part)

        computed.clear()
        got = refresh_by_symbol(path, rows, counted)
        assert rows_of(got) == rows_of(weekly(rows))
        return {row.symbol for part in computed for row in part.select("symbol").distinct().collect()}

    start = bars(spark, GOLDEN)
    assert refresh(start) == {"AAA", "BBB"}
    assert refresh(start.withColumn("load_timestamp", F.current_timestamp())) == set()
    corrected = start.withColumn("close", F.expr("CASE WHEN symbol = 'AAA' AND date = '2024-01-08' THEN 99 ELSE close END").cast("double"))
    assert refresh(corrected) == {"AAA"}
    assert refresh(start) == {"AAA"}
    assert refresh(start.where("date < '2024-01-12'")) == {"AAA"}
    assert refresh(start.where("symbol = 'AAA'")) == {"AAA"}
    added = start.union(bars(spark, [("CCC", DAY, 1, 2, 1, 2, 5)]))
    assert refresh(added) == {"AAA", "BBB", "CCC"} - {"AAA"}
    assert refresh(start.limit(0)) == set()
    repeated = start.union(start.where("date = '2024-01-12'"))
    with pytest.raises(Exception, match="repeated bar"):
        refresh_by_symbol(path, repeated, weekly).collect()
    assert refresh(start) == {"AAA", "BBB"}


def test_refresh_keeps_bars_without_a_symbol(spark, scratch):
    rows = bars(spark, [*GOLDEN, (None, DAY, 1, 2, 1, 2, 5)])
    for _ in range(2):
        got = refresh_by_symbol(f"{scratch}/refresh-null", rows, marts.daily_metrics)
        assert rows_of(got) == rows_of(marts.daily_metrics(rows))


def test_refresh_computes_its_bars_once(spark, scratch):
    source = f"{scratch}/refresh-source"
    bars(spark, GOLDEN).write.parquet(source)
    parts = []

    def daily(part):
        parts.append(part)
        return marts.daily_metrics(part)

    got = refresh_by_symbol(f"{scratch}/refresh-once", spark.read.parquet(source), daily)
    assert rows_of(got) == rows_of(marts.daily_metrics(bars(spark, GOLDEN)))
    assert parts and not any(source in file for part in parts for file in part.inputFiles())


def test_refresh_looks_up_symbols_without_moving_stored_rows(spark, scratch):
    path = f"{scratch}/refresh-plan"
    start = bars(spark, [*GOLDEN, (None, DAY, 1, 2, 1, 2, 5), (None, DAY, 1, 2, 1, 2, 5)])
    corrected = start.withColumn("volume", F.expr("CASE WHEN symbol IS NULL THEN 6 ELSE volume END").cast("long"))
    for rows, joins in ((start, 0), (corrected, 1), (corrected, 1), (start.where("symbol IS NULL"), 0)):
        got = refresh_by_symbol(path, rows, marts.daily_metrics)
        plan = got._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == joins
        assert "Exchange hashpartitioning" not in plan
        assert rows_of(got) == rows_of(marts.daily_metrics(rows))


def test_weekly_refresh_after_withdrawn_deliveries(spark, base, scratch):
    folder = f"{scratch}/withdrawn"
    for name in ("raw_bars", "symbols", "deliveries"):
        jobs.read_table(spark, base, name).dropDuplicates().write.parquet(f"{folder}/{name}.parquet")
    feed = jobs.read_table(spark, base, "feed_bars")
    last = feed.agg(F.max("delivery_id")).first()[0]
    for part in (feed, feed.where(F.col("delivery_id") < last), feed.where(F.col("delivery_id") < last - 3), feed):
        part.write.mode("overwrite").parquet(f"{folder}/feed_bars.parquet")
        jobs.read_table(spark, base, "load_runs").write.mode("overwrite").parquet(f"{folder}/load_runs.parquet")
        spark.catalog.clearCache()
        merged = jobs.raw_upsert_from_deliveries(spark, folder)
        got = jobs.refresh_weekly_after_upsert(spark, folder)
        assert [row.asDict() for row in got.collect()] == [row.asDict() for row in marts.weekly_from_bars(merged).collect()]
        assert rows_of(jobs.refresh_after_upsert(spark, folder)) == rows_of(marts.daily_metrics(merged))


def test_tables_switch_together_or_not_at_all(spark, scratch):
    one, two = spark.range(1), spark.range(2)
    switch_tables(spark, {"joint.a": write_version(one, "joint.a"), "joint.b": write_version(one, "joint.b")})
    with pytest.raises(Exception):
        switch_tables(spark, {"joint.a": write_version(two, "joint.a"), "joint.new": write_version(two, "joint.new"), "joint.b c;": "nowhere"})
    assert spark.table("joint.a").count() == 1
    assert not spark.catalog.tableExists("joint.new")


def test_faulty_bars_are_quarantined_with_their_reasons(spark):
    nan = float("nan")
    rows = [
        ("A", DAY, 1, 2, 1, 2, 5),
        ("A", DAY, 1, 2, 1, 2, 5),
        ("B", DAY, 1, 2, 1, 2, 5),
        ("B", DAY, 1, 3, 1, 2, 5),
        ("C", DAY, 1, 2, 1, 2, 5),
        ("C", DAY, -1, 1, 2, nan, 5),
        ("D", DAY, 1, nan, None, 2, None),
        (None, DAY, 1, 2, 1, 2, 5),
        (None, DAY, 1, 2, 1, 2, 5),
    ]
    found = bars_with_faults(bars(spark, rows))
    reasons = sorted((str(row.symbol), row.high, row.reasons) for row in found.collect() if row.symbol != "D")
    assert reasons == [
        ("A", 2.0, []),
        ("B", 2.0, ["repeated_key"]),
        ("B", 3.0, ["repeated_key"]),
        ("C", 1.0, ["missing_values", "negative_prices", "inconsistent_hl"]),
        ("C", 2.0, []),
        ("None", 2.0, ["missing_values"]),
    ]
    assert sorted(row.symbol for row in clean_bars(found).collect()) == ["A", "C", "D"]


def test_clean_layer_always_gives_weeks(spark, data_root):
    folder = os.path.join(data_root, "odd")
    checked = jobs.clean_staging_bars(spark, folder)
    clean, rest = spark.table("mkt_staging.clean_bars"), spark.table("mkt_staging.quarantined_bars")
    assert clean.count() + rest.count() == checked.count()
    assert marts.weekly_from_bars(clean).count() > 0
    assert clean.groupBy("symbol", "date").count().where("count > 1").isEmpty()


def test_features_survive_the_way_through_text_files(spark, scratch):
    names = ["", '""', '"', "a,b", "line\nbreak", "car\rriage", " edge ", 'quo"ted', "\\", "NULL"]
    values = [(name, DAY, 1.5, *[float("1e-7")] * 5, None if name == "" else 3, 4, 0.1, -0.0, 1 / 3) for name in names]
    schema = features.prepare_features(spark.createDataFrame([], RAW_BARS), DAY).schema
    table = spark.createDataFrame(values, schema)
    back = features.write_features_csv(table, f"{scratch}/features-csv")
    assert back.columns == FEATURE_COLUMNS
    assert rows_of(back) == rows_of(table)
