"""Windows over a series in slices equal windows over the whole series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from barworks.operators import marts
from barworks.operators.series import CARRIED, SLICE, in_slices, own_bars, series_window

#: Days after 2020-01-01: a long series, one with wide gaps, and one of a single bar.
SERIES = {"LONG": range(900), "THIN": [0, 1, 200, 400, 401, 650, 1200, 1201], None: range(0, 700, 50), "ONE": [5]}


def _bars(spark):
    start = dt.date(2020, 1, 1)
    rows = [
        (symbol, start + dt.timedelta(day), float(day * 37 % 101 + 1))
        for symbol, days in SERIES.items()
        for day in days
    ]
    return spark.createDataFrame([*rows, ("THIN", None, 7.0)], "symbol string, date date, close double")


def _values(window):
    values = {f"lag_{k}": F.lag("close", k).over(window) for k in (1, 5)}
    return {**values, "next": F.lead("close", 2).over(window), "mean": F.avg("close").over(window.rowsBetween(-4, 0))}


def test_sliced_windows_equal_whole_ones(spark):
    bars = _bars(spark)
    whole = bars.withColumns(_values(Window.partitionBy("symbol").orderBy(F.col("date").asc_nulls_first())))
    sliced = own_bars(in_slices(bars, before=5, after=2).withColumns(_values(series_window()))).drop(SLICE)
    assert whole.exceptAll(sliced).isEmpty() and sliced.exceptAll(whole).isEmpty()


def test_one_long_series_spreads_over_slices(spark):
    long = in_slices(_bars(spark).where("symbol = 'LONG'"), before=5)
    sizes = long.groupBy(SLICE).agg(F.count("*").alias("n"), F.sum(F.col(CARRIED).cast("int")).alias("carried"))
    rows = sorted(sizes.collect())
    assert len(rows) == 11
    assert max(row["n"] for row in rows) == 13 * 7 + 5
    assert [row["carried"] for row in rows] == [0] + [5] * 10


def test_no_bars_give_no_slices(spark):
    assert in_slices(_bars(spark).limit(0), before=5, after=1).isEmpty()


def test_volatility_reaches_across_slices(spark):
    daily = _bars(spark).withColumnRenamed("close", "daily_return")
    found = marts.rolling_volatility(daily, 100)
    window = Window.partitionBy("symbol").orderBy("date").rowsBetween(-99, 0)
    dated = daily.where("symbol IS NOT NULL AND date IS NOT NULL")
    whole = dated.select("symbol", "date", F.stddev_samp("daily_return").over(window).alias("volatility"))
    found = found.select("symbol", "date", "volatility")
    assert whole.exceptAll(found).isEmpty() and found.exceptAll(whole).isEmpty()
