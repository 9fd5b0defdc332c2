"""Symbols whose daily returns move together.

Symbols are dealt into blocks, and each two blocks meet in one task, which
correlates all their symbols by products of matrices.  A task holds the returns
of two blocks at most and passes on only the best peers of each symbol.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barworks.session import cut_lineage

PEERS = "symbol string, peer string, correlation double, common_days long"


def _correlations(one: np.ndarray, two: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each two rows over the days both have, and the number of these days.

    Missing returns are NaN.  A pair that does not count has a correlation of -inf.
    """
    has_one, has_two = (~np.isnan(one)).astype(float), (~np.isnan(two)).astype(float)
    one, two = np.nan_to_num(one), np.nan_to_num(two)
    days, sum_one, sum_two = has_one @ has_two.T, one @ has_two.T, has_one @ two.T
    spread_one = days * (one**2 @ has_two.T) - sum_one**2
    spread_two = days * (has_one @ (two**2).T) - sum_two**2
    counts = (days >= min_days) & (spread_one > 0) & (spread_two > 0)
    shared = days * (one @ two.T) - sum_one * sum_two
    scale = np.sqrt(np.where(counts, spread_one, 1)) * np.sqrt(np.where(counts, spread_two, 1))
    return np.where(counts, np.clip(shared / scale, -1, 1), -np.inf), days.astype(int)


def _block_peers(k: int, min_days: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        at, symbols = pd.factorize(rows["symbol"], sort=True)
        day, dates = pd.factorize(rows["date"])
        returns = np.full((len(symbols), len(dates)), np.nan)
        # Returns have two decimals.  Sums of whole numbers are exact, so a constant series has no spread.
        returns[at, day] = np.round(rows["daily_return"] * 100)
        block = np.zeros(len(symbols), int)
        block[at] = rows["block"]
        low, high = (np.flatnonzero(block == rows[side].iloc[0]) for side in ("low", "high"))
        found, days = _correlations(returns[low], returns[high], min_days)
        sides = [(low, high, found, days), (high, low, found.T, days.T)]
        if np.array_equal(low, high):
            np.fill_diagonal(found, -np.inf)
            sides = [(low, high, np.minimum(found, found.T), days)]
        best = []
        for own, others, correlation, common in sides:
            order = np.argsort(-correlation, axis=1, kind="stable")[:, :k]
            row = np.arange(len(own))[:, None]
            names = np.repeat(symbols[own], order.shape[1])
            columns = names, symbols[others[order.ravel()]], correlation[row, order].ravel(), common[row, order].ravel()
            best.append(pd.DataFrame(dict(zip(("symbol", "peer", "correlation", "common_days"), columns))))
        peers = pd.concat(best)
        return peers[np.isfinite(peers["correlation"])]

    return run


def correlated_peers(daily: DataFrame, k: int = 10, min_days: int = 60, block_symbols: int = 256) -> DataFrame:
    """For each symbol, the ``k`` others whose ``daily_return`` correlates most with its own.

    ``daily`` has one row per symbol and date.  Rows without a symbol, date or
    return take no part.  A pair counts if both have returns on ``min_days`` common
    dates or more and neither is constant there; a symbol without such a peer has
    no row.  Returns ``symbol``, ``rank`` (1 is the highest), ``peer``,
    ``correlation`` and ``common_days``.
    """
    returns = cut_lineage(daily.select("symbol", "date", "daily_return").dropna())
    blocks = max(1, math.ceil(returns.select("symbol").distinct().count() / block_symbols))
    met = returns.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    peers = met.groupBy("low", "high").applyInPandas(_block_peers(k, min_days), PEERS)
    best_first = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    ranked = peers.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("symbol", "rank", "peer", "correlation", "common_days")
