"""Plan shapes and whole-table properties on the stored tables."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from barworks import jobs
from barworks.operators import marts
from barworks.sources.feeds import distinct_vendor_rows
from barworks.sources.tables import read_table


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_raw_to_weekly_shuffles_whole_bars_once(spark, data_root):
    weekly = marts.weekly_from_bars(read_table(spark, f"{data_root}/sf0.01", "raw_bars"))
    plan = _plan(weekly)
    # One for all bars; two for the four bars at the end of each slice, which are limited before them.
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == 3
    assert "row_number(), 4, Partial" in plan
    assert "Python" not in plan


def test_scan_prunes_columns_and_pushes_window_filter(spark, data_root):
    df = jobs.trailing_history(spark, f"{data_root}/sf0.01", as_of="2026-12-31").select("symbol", "date")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan
    assert "ReadSchema: struct<date:date,symbol:string>" in plan


def test_weekly_totals_add_up_to_daily(spark, data_root):
    base = f"{data_root}/sf0.01"
    daily = jobs.daily_metrics(spark, base).where("symbol IS NOT NULL AND date IS NOT NULL")
    weekly = marts.weekly_summary(daily, ordered=False)
    d = daily.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), F.sum("volume").alias("v"))
    w = weekly.groupBy("symbol").agg(F.sum("trading_days").alias("n"), F.sum("weekly_volume").alias("v"))
    assert d.exceptAll(w).count() == 0 and w.exceptAll(d).count() == 0


def test_symbols_do_not_affect_each_other(spark, data_root):
    base = f"{data_root}/sf0.01"
    raw = jobs._raw(spark, base)
    one = raw.select("symbol").where("symbol IS NOT NULL").first()["symbol"]
    alone = marts.daily_metrics(raw.where(F.col("symbol") == one))
    together = marts.daily_metrics(raw).where(F.col("symbol") == one)
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


def test_merge_conforms_the_feed_once_and_without_sorting_copies(spark, data_root):
    base = f"{data_root}/sf0.01"
    merged = jobs._merged(spark, base, None)
    assert "feed_bars" not in _plan(merged)
    assert "SortAggregate" not in _plan(distinct_vendor_rows(read_table(spark, base, "feed_bars")))


def test_layer_jobs_publish_what_they_return(spark, data_root):
    base = f"{data_root}/sf0.01"
    for job, name in (
        (jobs.staging_bars, jobs.LAYERS.staging),
        (jobs.daily_metrics, jobs.LAYERS.daily),
        (jobs.weekly_summary, jobs.LAYERS.weekly),
    ):
        rows, stored = job(spark, base), spark.table(name)
        assert rows.columns == stored.columns
        assert rows.count() == stored.count() > 0
        assert rows.exceptAll(stored).isEmpty()
