"""Peers by correlation, against pandas on series made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from barworks import jobs
from barworks.operators.peers import correlated_peers

SCHEMA = "symbol string, date date, daily_return double"


@pytest.mark.parametrize("block_symbols", [2, 100])
def test_peers_match_pairwise_correlations(spark, block_symbols):
    random = np.random.default_rng(5)
    market = random.normal(0, 2, 40)
    returns = pd.DataFrame({f"S{n}": market * n / 4 + random.normal(0, 2, 40) for n in range(9)}).round(2)
    returns = returns.mask(random.random(returns.shape) < 0.3)
    returns["FLAT"] = 0.1
    returns["NEW"] = returns["S8"].where(returns.index > 35)
    start = dt.date(2024, 1, 1)
    rows = [(name, start + dt.timedelta(days), None if np.isnan(value) else float(value)) for name in returns for days, value in returns[name].items()]
    rows += [(None, start, 1.0), ("S1", None, 1.0)]
    found = correlated_peers(spark.createDataFrame(rows, SCHEMA), k=3, min_days=10, block_symbols=block_symbols).collect()

    expected = returns.drop(columns="FLAT").corr(min_periods=10)
    got = {(row.symbol, row["rank"]): row for row in found}
    assert len(got) == len(found) == 9 * 3
    for name in (f"S{n}" for n in range(9)):
        best = expected[name].drop(name).dropna().nlargest(3)
        for rank, (peer, value) in enumerate(best.items(), 1):
            row = got[name, rank]
            assert row.peer == peer and row.correlation == pytest.approx(value, abs=1e-9)
            assert row.common_days == returns[[name, peer]].dropna().shape[0]


def test_no_returns_give_no_peers(spark):
    assert correlated_peers(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_stored_bars_give_ranked_peers(spark, data_root):
    rows = jobs.correlated_peers(spark, os.path.join(data_root, "sf0.01"), k=4).collect()
    by_pair = {(row.symbol, row.peer): row.correlation for row in rows}
    assert rows and all(row.common_days >= 60 and row["rank"] <= 4 and row.symbol != row.peer for row in rows)
    assert all(by_pair.get((peer, symbol), value) == value for (symbol, peer), value in by_pair.items())
