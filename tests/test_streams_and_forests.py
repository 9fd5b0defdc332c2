"""Streams agree with their batch equivalents; forests obey their laws."""

from __future__ import annotations

import datetime as dt
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from barworks import jobs
from barworks.operators import history, marts
from barworks.plans.by_symbol import refresh_by_symbol
from barworks.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark


def _as_result(df):
    from tests.compare import Result

    return Result(df.columns, rows_of_spark(df))


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def test_feed_stream_upsert_equals_batch_merge(spark, base, scratch):
    out = f"{scratch}/stream-upsert"
    streamed = jobs.feed_stream_upsert(spark, base, out_dir=out)
    s = jobs._sources(spark, base)
    batch = history.current_feed_bars(history.feed_versions(s.feed, s.deliveries, s.symbols))
    assert_same_rows(streamed, _as_result(batch.select(*streamed.columns)))
    # A rerun finds nothing new and keeps the same answer.
    again = jobs.feed_stream_upsert(spark, base, out_dir=out)
    assert again.count() == streamed.count()
    daily = jobs.stream_daily_metrics(spark, base, out_dir=out)
    assert_same_rows(daily, _as_result(marts.daily_metrics(batch)))
    weekly = jobs.stream_weekly_summary(spark, base, out_dir=out)
    assert_same_rows(weekly, _as_result(marts.weekly_summary(marts.daily_metrics(batch), ordered=False)))


def test_stream_load_monitor_equals_batch_report(spark, base, scratch):
    got = jobs.stream_load_monitor(spark, base, out_dir=f"{scratch}/stream-monitor")
    report = jobs.load_validation_report(spark, base)
    rows = jobs.approx_symbols_per_run(spark, base).select("run_id", "rows")
    want = rows.join(report, "run_id").select(*got.columns)
    assert_same_rows(got, _as_result(want))


def test_forest_holdout_laws(spark, base):
    holdout = jobs.forest_holdout(spark, base, n_trees=30)
    models = jobs.train_symbol_forests(spark, base, n_trees=30).select(
        "symbol", "label_min", "label_max"
    )
    out = holdout.join(models, "symbol")
    assert out.where((F.col("predicted") < F.col("label_min")) | (F.col("predicted") > F.col("label_max"))).count() == 0
    assert holdout.where(F.abs(F.col("error") - (F.col("predicted") - F.col("actual"))) > 1e-9).count() == 0
    metrics = jobs.forest_error_metrics(spark, base, n_trees=30).collect()
    for r in metrics:
        assert r["rmse"] >= r["mae"] - 1e-12 >= abs(r["mean_error"]) - 1e-9
        assert r["r2"] is None or r["r2"] <= 1.0
    # On average the forest beats predicting each symbol's training mean.
    split = jobs._split(spark, base, None, 365, 42)
    means = split.where("not is_test").groupBy("symbol").agg(F.avg("close").alias("m"))
    base_rmse = (
        split.where("is_test").join(means, "symbol")
        .groupBy("symbol").agg(F.sqrt(F.avg((F.col("close") - F.col("m")) ** 2)).alias("r"))
    )
    mean_rmse = base_rmse.agg(F.avg("r")).first()[0]
    forest_rmse = np.mean([r["rmse"] for r in metrics])
    assert forest_rmse < mean_rmse


def test_forecast_dates_next_trading_day(spark, base):
    out = jobs.forest_forecast(spark, base, n_trees=10).collect()
    assert out
    for r in out:
        assert r["next_date"] > r["last_date"]
        assert abs(r["predicted_change"] - (r["predicted_close"] - r["last_close"])) < 1e-9


def test_ingest_replaces_and_keeps_table_on_empty_load(spark, base, scratch):
    from barworks.plans import refresh

    s = jobs._sources(spark, base)
    root = f"{scratch}/ingest"
    runs = [r["run_id"] for r in s.load_runs.orderBy("started_at").collect()]
    first = refresh.ingest_load_run(s, runs[0], root=root, target="t_raw.bars")
    second = refresh.ingest_load_run(s, runs[1], root=root, target="t_raw.bars")
    table = spark.table("t_raw.bars")
    assert table.count() == second.table.count()
    assert table.select("load_timestamp").distinct().count() == 1
    empty = s.deliveries.where("status = 'ok'")
    no_ok = refresh.Sources(s.load_runs, s.deliveries.where("status <> 'ok'"), s.feed, s.symbols)
    with pytest.raises(refresh.EmptyLoadError):
        refresh.ingest_load_run(no_ok, runs[0], root=root, target="t_raw.bars")
    assert spark.table("t_raw.bars").count() == second.table.count()
    assert first.report.first()["rows_loaded"] == first.table.count()
    assert empty.count() > 0


def test_replay_resumes_after_stop(spark, base, scratch):
    from barworks.plans import replay

    s = jobs._sources(spark, base)
    out = f"{scratch}/replay"
    ordered = [r["run_id"] for r in s.load_runs.orderBy("started_at", "run_id").collect()]
    # Simulate a stop after the first chunk: replay only the first runs, then all.
    first_runs = refresh_sources_subset(s, ordered[:3])
    replay.replay_runs(first_runs, out, runs_per_chunk=2)
    resumed = replay.replay_runs(s, out, runs_per_chunk=4)
    fresh = replay.replay_runs(s, f"{scratch}/replay-fresh", runs_per_chunk=100)
    assert_same_rows(resumed, _as_result(fresh))
    finished = spark.read.parquet(f"{out}/_progress").select("run_id")
    assert finished.count() == finished.distinct().count() == len(ordered)


def refresh_sources_subset(s, run_ids):
    from barworks.plans.refresh import Sources

    return Sources(s.load_runs.where(F.col("run_id").isin(run_ids)), s.deliveries, s.feed, s.symbols)


def test_refresh_after_upsert_equals_full_recompute(spark, base, scratch):
    merged = jobs.raw_upsert_from_deliveries(spark, base)
    got = jobs.refresh_after_upsert(spark, base, daily_path=f"{scratch}/daily")
    # No stored table yet: the first call built it in full from the merged bars.
    assert_same_rows(got, _as_result(marts.daily_metrics(merged).select(*got.columns)))
    # Start from the raw-based table, then refresh only the changed symbols.
    path = f"{scratch}/daily-from-raw"
    refresh_by_symbol(path, read_table(spark, base, "raw_bars"), marts.daily_metrics)
    refreshed = jobs.refresh_after_upsert(spark, base, daily_path=path)
    assert_same_rows(refreshed, _as_result(marts.daily_metrics(merged).select(*refreshed.columns)))


def test_replay_of_many_runs_reads_the_feed_a_few_times(spark, scratch, monkeypatch):
    from barworks.plans import replay
    from barworks.plans.refresh import Sources
    from barworks.schemas import TABLE_SCHEMAS

    def table(name, rows):
        schema = TABLE_SCHEMAS[name]
        return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)

    at = [dt.datetime(2024, 1, 1 + i, 12) for i in range(20)]
    ids = range(20)
    s = Sources(
        table("load_runs", [{"run_id": i, "started_at": at[i], "symbols_requested": "A", "target": f"t{i % 2}"} for i in ids]),
        table("deliveries", [{"delivery_id": i, "run_id": i, "symbol": "A", "delivered_at": at[i], "status": "ok"} for i in ids]),
        table("feed_bars", [{"delivery_id": i, "row_num": 0, "symbol": "A", "bar_ts": at[i], "close": float(i)} for i in ids]),
        table("symbols", [{"symbol": "A", "tz": "UTC"}]),
    )
    passes = []
    rows_of = replay.chunk_rows
    monkeypatch.setattr(replay, "chunk_rows", lambda sources, runs: passes.append(runs) or rows_of(sources, runs))
    final = replay.replay_runs(s, f"{scratch}/replay-many", runs_per_chunk=1)
    assert sorted((r["target"], r["run_id"], r["close"]) for r in final.collect()) == [("t0", 18, 18.0), ("t1", 19, 19.0)]
    assert [run for runs in passes for run in runs] == list(ids)
    assert len(passes) <= replay.MOST_CHUNKS
