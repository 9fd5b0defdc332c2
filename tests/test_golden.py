"""Small hand-built tables with known answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from barworks.functions.expressions import round_half_away, split_symbol_list
from barworks.operators import calendar_ops, evaluation, features, marts, quality
from barworks.schemas import RAW_BARS
from barworks.sources.feeds import unique_names

D = dt.date

# (symbol, date, open, high, low, close, volume); BBB covers zeros and NULLs.
GOLDEN = [
    ("AAA", D(2024, 1, 4), 100, 104, 99, 102, 1000),
    ("AAA", D(2024, 1, 5), 102, 103, 100, 101, 1500),
    ("AAA", D(2024, 1, 8), 101, 106, 101, 105, 1200),
    ("AAA", D(2024, 1, 9), 105, 107, 104, 105, 800),
    ("AAA", D(2024, 1, 10), 105, 110, 103, 108, 2000),
    ("AAA", D(2024, 1, 11), 108, 109, 105, 106, 1000),
    ("AAA", D(2024, 1, 12), 106, 112, 106, 111, 1250),
    ("BBB", D(2024, 1, 6), 0, 2, 0, 0, 0),
    ("BBB", D(2024, 1, 7), None, 12, 9, 10, None),
    ("BBB", D(2024, 1, 8), 10, 11, 8, None, 300),
    ("BBB", D(2024, 1, 9), 9, 13, 9, 12, 200),
]

EXPECTED_DAILY = {
    ("AAA", D(2024, 1, 4)): (None, 5.0, 102.0, 5, "Up"),
    ("AAA", D(2024, 1, 5)): (-0.98, 2.94, 101.5, 6, "Down"),
    ("AAA", D(2024, 1, 8)): (3.96, 4.95, 102.67, 2, "Up"),
    ("AAA", D(2024, 1, 9)): (0.0, 2.86, 103.25, 3, "Flat"),
    ("AAA", D(2024, 1, 10)): (2.86, 6.67, 104.2, 4, "Up"),
    ("AAA", D(2024, 1, 11)): (-1.85, 3.7, 105.0, 5, "Down"),
    ("AAA", D(2024, 1, 12)): (4.72, 5.66, 107.0, 6, "Up"),
    ("BBB", D(2024, 1, 6)): (None, None, 0.0, 7, "Flat"),
    ("BBB", D(2024, 1, 7)): (None, None, 5.0, 1, "Flat"),
    ("BBB", D(2024, 1, 8)): (None, 30.0, 5.0, 2, "Flat"),
    ("BBB", D(2024, 1, 9)): (None, 44.44, 7.33, 3, "Up"),
}


def _f(v):
    return None if v is None else float(v)


def bars(spark, rows):
    data = [
        (d, s, _f(o), _f(h), _f(lo), _f(c), None, v, None, None)
        for s, d, o, h, lo, c, v in rows
    ]
    return spark.createDataFrame(data, RAW_BARS)


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, abs_tol=tol)
    return a == b


def test_daily_metrics_golden(spark):
    out = marts.daily_metrics(bars(spark, GOLDEN)).collect()
    assert len(out) == len(GOLDEN)
    for r in out:
        want = EXPECTED_DAILY[(r["symbol"], r["date"])]
        got = (r["daily_return"], r["daily_volatility"], r["moving_avg_5d"], r["day_of_week"], r["day_direction"])
        assert all(close(a, b) for a, b in zip(got, want)), (r, want)


def test_daily_metrics_ignores_input_order_and_partitioning(spark):
    a = marts.daily_metrics(bars(spark, GOLDEN)).collect()
    b = marts.daily_metrics(bars(spark, list(reversed(GOLDEN))).repartition(5)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_weekly_summary_golden(spark):
    out = [tuple(r) for r in marts.weekly_from_bars(bars(spark, GOLDEN)).collect()]
    want = [
        (D(2024, 1, 7), "AAA", 1.938, 4.768, 112.0, 101.0, 6250, 5, 101.0, 111.0, 9.9),
        (D(2024, 1, 7), "BBB", None, 37.22, 13.0, 8.0, 500, 3, None, 12.0, None),
        (D(2023, 12, 31), "AAA", -0.98, 3.97, 104.0, 99.0, 2500, 2, 100.0, 101.0, 1.0),
        (D(2023, 12, 31), "BBB", None, None, 2.0, 0.0, 0, 1, 0.0, 0.0, None),
    ]
    assert len(out) == len(want)
    for g, w in zip(out, want):
        assert all(close(a, b) for a, b in zip(g, w)), (g, w)


def test_weekly_monday_moves_sunday_bar_back(spark):
    out = marts.weekly_from_bars(bars(spark, GOLDEN), "monday").collect()
    weeks = {(r["symbol"], r["week_starting"]): r["trading_days"] for r in out}
    # BBB's Saturday 6th and Sunday 7th belong to the week of Monday 1st.
    assert weeks[("BBB", D(2024, 1, 1))] == 2
    assert weeks[("BBB", D(2024, 1, 8))] == 2


def test_weekly_movers_rank_by_return(spark):
    weekly = marts.weekly_from_bars(bars(spark, GOLDEN), ordered=False)
    out = {tuple(r) for r in calendar_ops.top_weekly_movers(weekly, 1).collect()}
    assert out == {(D(2024, 1, 7), 1, "AAA", 9.9), (D(2023, 12, 31), 1, "AAA", 1.0)}


def test_weekly_summary_fails_on_repeated_boundary_bar(spark):
    rows = GOLDEN + [GOLDEN[0]]
    with pytest.raises(Exception, match="repeated bar on a week boundary"):
        marts.weekly_from_bars(bars(spark, rows)).count()
    with pytest.raises(Exception, match="repeated bar on a week boundary"):
        marts.weekly_from_bars(bars(spark, rows)).collect()


# Dirty bars: negative cells, high below low, NaN and NULL cells, NULL keys.
DIRTY = [
    ("CCC", D(2024, 1, 2), -1, 5, -2, 4, 10),
    ("CCC", D(2024, 1, 3), 4, 3, 5, 4, 10),
    ("CCC", D(2024, 1, 4), None, 5, float("nan"), float("nan"), 10),
    (None, D(2024, 1, 5), 4, 5, 3, 4, 10),
    ("CCC", None, 4, 5, 3, 4, 10),
]


def test_bar_quality_counts_dirty(spark):
    r = quality.bar_quality_counts(bars(spark, DIRTY)).first()
    assert (r["rows_checked"], r["negative_prices"], r["inconsistent_hl"], r["missing_values"]) == (5, 1, 1, 4)


def test_not_null_checks_dirty(spark):
    rows = {(r["model"], r["column_name"]): r["failures"] for r in quality.not_null_checks(bars(spark, DIRTY)).collect()}
    assert rows == {
        ("stg_stock_data", "date"): 1,
        ("stg_stock_data", "symbol"): 1,
        ("daily_metrics", "date"): 1,
        ("daily_metrics", "symbol"): 1,
        ("weekly_summary", "week_starting"): 0,
        ("weekly_summary", "symbol"): 0,
    }
    with pytest.raises(quality.KeyCheckError):
        quality.enforce_key_checks(quality.not_null_checks(bars(spark, DIRTY)))
    weekly = marts.weekly_from_bars(bars(spark, DIRTY)).collect()
    assert len(weekly) == 1 and weekly[0]["trading_days"] == 3


def test_features_golden(spark):
    raw = bars(spark, GOLDEN)
    out = features.prepare_features(raw, "2024-01-12", 365).orderBy("date").collect()
    assert [r["date"] for r in out] == [D(2024, 1, 11), D(2024, 1, 12)]
    first = out[0]
    assert [first[f"prev_close_{k}"] for k in range(1, 6)] == [108, 105, 105, 101, 102]
    assert first["prev_volume_1"] == 2000
    assert first["price_change"] == -2
    assert math.isclose(first["price_change_pct"], -2 / 108)
    assert math.isclose(first["volume_change_pct"], -0.5)
    # The window filter runs before the lags, so a 7-day window keeps only the last row.
    week = features.prepare_features(raw, "2024-01-12", 7).collect()
    assert [r["date"] for r in week] == [D(2024, 1, 12)]


def test_error_metrics_fixture(spark):
    rows = [
        ("A", 10.0, 11.0), ("A", 12.0, 11.0), ("A", 14.0, 16.0),
        ("B", 5.0, 5.0), ("B", 5.0, 5.0),
        ("C", 5.0, 6.0), ("C", 5.0, 4.0),
        ("D", 7.0, 9.0),
    ]
    holdout = spark.createDataFrame(rows, "symbol string, actual double, predicted double").withColumn(
        "error", F.col("predicted") - F.col("actual")
    )
    got = {r["symbol"]: r for r in evaluation.error_metrics(holdout).collect()}
    assert got["A"]["count"] == 3
    assert math.isclose(got["A"]["mae"], 4 / 3)
    assert math.isclose(got["A"]["mse"], 2.0)
    assert math.isclose(got["A"]["rmse"], math.sqrt(2))
    assert math.isclose(got["A"]["mean_error"], 2 / 3)
    assert math.isclose(got["A"]["r2"], 0.25)
    assert got["B"]["r2"] == 1.0 and got["C"]["r2"] == 0.0 and got["D"]["r2"] is None
    ranking = evaluation.model_ranking(evaluation.error_metrics(holdout)).orderBy("rank").collect()
    assert [(r["rank"], r["symbol"]) for r in ranking] == [(1, "B"), (2, "C"), (3, "A"), (4, "D")]


@pytest.mark.parametrize("n,tests", [(2, 1), (5, 1), (6, 2), (247, 50)])
def test_split_sizes(spark, n, tests):
    start = D(2020, 1, 1)
    rows = [("S", start + dt.timedelta(days=i), 1.0) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    out = evaluation.train_test_split(df)
    assert out.count() == n
    assert out.where("is_test").count() == tests


def test_split_leaves_out_single_row_symbols(spark):
    df = spark.createDataFrame([("S", D(2020, 1, 1), 1.0)], "symbol string, date date, close double")
    assert evaluation.train_test_split(df).count() == 0


CALENDAR_CASES = [
    (D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 8)),
    (D(2024, 1, 12), D(2024, 1, 16), D(2024, 1, 16)),
    (D(2024, 2, 16), D(2024, 2, 19), D(2024, 2, 20)),
    (D(2024, 3, 28), D(2024, 3, 29), D(2024, 4, 1)),
    (D(2024, 5, 24), D(2024, 5, 28), D(2024, 5, 28)),
    (D(2024, 6, 18), D(2024, 6, 20), D(2024, 6, 20)),
    (D(2020, 6, 18), D(2020, 6, 19), D(2020, 6, 19)),
    (D(2020, 7, 2), D(2020, 7, 6), D(2020, 7, 6)),
    (D(2024, 8, 30), D(2024, 9, 3), D(2024, 9, 3)),
    (D(2024, 10, 11), D(2024, 10, 14), D(2024, 10, 14)),
    (D(2024, 11, 27), D(2024, 11, 29), D(2024, 11, 29)),
    (D(2022, 12, 23), D(2022, 12, 27), D(2022, 12, 27)),
    (D(2021, 12, 30), D(2022, 1, 3), D(2022, 1, 3)),
]


def test_unique_names(spark):
    df = spark.createDataFrame([(["a", "a", "a.1", "a"],), (["Close", "Close", "close"],)], "h array<string>")
    out = [r["u"] for r in df.select(unique_names(F.col("h")).alias("u")).collect()]
    assert out == [["a", "a.1", "a.1.1", "a.2"], ["Close", "Close.1", "close"]]


def test_split_symbol_list(spark):
    # Made-up request lists with blanks, tabs and a trailing comma.
    df = spark.createDataFrame([(" AAA, BBB",), ("\tX ,,Y,",)], "s string")
    out = [r["p"] for r in df.select(split_symbol_list(F.col("s")).alias("p")).collect()]
    assert out == [["AAA", "BBB"], ["X", "", "Y", ""]]


def test_round_half_away(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (-0.004,)], "x double")
    out = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert out == [2.5, -2.5, 0.13, 0.0]
