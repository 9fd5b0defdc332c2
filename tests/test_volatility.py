"""Volatility forecasts: better than the last week, and blind to what comes later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barworks import jobs
from barworks.operators.volatility import volatility_forecast, volatility_inputs

SUNDAY = dt.date(2024, 1, 7)
CUTOFF = dt.date(2024, 7, 7)  # week 26


def _weekly(spark, rows):
    weeks = [(symbol, SUNDAY + dt.timedelta(7 * week), value) for symbol, week, value in rows]
    return spark.createDataFrame(weeks, "symbol string, week_starting date, avg_daily_volatility double")


def _forecast(spark, rows):
    found = volatility_forecast(volatility_inputs(_weekly(spark, rows)), F.lit(CUTOFF)).collect()
    return {(row["symbol"], (row["week_starting"] - SUNDAY).days // 7): row for row in found}


def _noisy(symbol, weeks, mean):
    return [(symbol, week, mean + (week * 7 % 5 - 2) * mean / 4) for week in weeks]


def test_forecasts_beat_the_last_week(spark, data_root):
    found = jobs.volatility_forecast(spark, f"{data_root}/sf0.01")
    assert found.where("predicted IS NULL OR predicted < 0 OR isnan(predicted)").isEmpty()
    errors = found.where("actual IS NOT NULL AND previous IS NOT NULL").agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("previous") - F.col("actual")))
    )
    model, last_week = errors.first()
    assert model < last_week
    assert spark.table("mkt_marts.volatility_forecast").count() == found.count() > 0


def test_each_known_week_and_the_coming_one_have_a_row(spark):
    rows = [*_noisy("A", range(30), 2.0), ("OLD", 3, 1.0), ("NEW", 28, 1.5), ("GAP", 2, 4.0), ("GAP", 27, None)]
    found = _forecast(spark, rows)
    assert set(found) == {("A", week) for week in range(26, 31)} | {("NEW", 29), ("GAP", 27), ("GAP", 28)}
    assert found["A", 30]["actual"] is None and found["NEW", 29]["previous"] == 1.5
    assert found["GAP", 27]["previous"] == 4.0 and found["GAP", 28]["previous"] is None
    assert all(row["predicted"] >= 0 for row in found.values())


def test_later_weeks_do_not_change_a_forecast(spark):
    rows = [*_noisy("A", range(32), 2.0), *_noisy("B", range(32), 5.0)]
    changed = [(symbol, week, value if week < 28 else value * 9) for symbol, week, value in rows]
    before, after = _forecast(spark, rows), _forecast(spark, reversed(changed))
    for key in [(symbol, week) for symbol in "AB" for week in (26, 27, 28)]:
        assert before[key]["predicted"] == after[key]["predicted"]
    assert before["A", 29]["predicted"] != after["A", 29]["predicted"]


def test_without_past_weeks_the_last_one_is_the_forecast(spark):
    found = _forecast(spark, [("A", 27, 2.5), ("B", 27, None)])
    assert found["A", 28]["predicted"] == 2.5 and found["B", 28]["predicted"] == 0
    assert _forecast(spark, [("A", 27, 2.5)][:0]) == {}
