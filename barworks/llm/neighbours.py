"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors become binary codes: a rotation learned on a bounded sample turns them
so that the signs of the coordinates lose little.  A code is cut into
substrings, each with an index of its own.  Two codes within a Hamming radius
agree in some substring up to the radius divided by the number of substrings
(pigeonhole), so probing each index with all close substrings retrieves every
code within the radius.  What it retrieves is ranked by the true distance.

The radius is learned too: the one that holds most true neighbours of sampled
vectors.  A query that finds too few vectors within it searches all of them.

Vectors are dealt into shards and queries into blocks, both of bounded size;
each shard answers each block, and the answers are merged.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.storage import sample_by_key

SUBSTRING_BITS = 8
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096


def learn_rotation(sample: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """The centre of the sample and a rotation that brings it close to the corners of a cube."""
    centre = sample.mean(axis=0)
    centred = sample - centre
    _, _, axes = np.linalg.svd(centred, full_matrices=False)
    size = sample.shape[1]
    axes = np.linalg.qr(np.vstack([axes, np.eye(size)]).T)[0]
    projected = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return centre, axes @ turn


def binary_codes(vectors: np.ndarray, centre: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """The signs of the rotated vectors, eight to a byte."""
    return np.packbits((vectors - centre) @ rotation > 0, axis=1)


def learn_radius(sample: np.ndarray, codes: np.ndarray, nearest: int, share: float) -> int:
    """The Hamming radius that holds ``share`` of the true neighbours of some sampled vectors."""
    distances = []
    for at in range(0, len(sample), max(len(sample) // 200, 1)):
        true = ((sample - sample[at]) ** 2).sum(axis=1)
        true[at] = np.inf
        close = np.argsort(true)[: min(nearest, len(sample) - 1)]
        distances.append(np.bitwise_count(codes[close] ^ codes[at]).sum(axis=1))
    return int(np.quantile(np.concatenate(distances), share)) + 1 if distances and len(sample) > 1 else codes.shape[1] * 8


class SubstringIndex:
    """Codes by the value of each of their substrings."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._order = np.argsort(codes, axis=0, kind="stable")
        values = np.arange(257)
        self._first = np.stack([np.searchsorted(codes[order, at], values) for at, order in enumerate(self._order.T)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes within ``radius`` of ``code``."""
        found = np.zeros(len(self._codes), bool)
        masks = _close_masks(radius // self._codes.shape[1])
        for at, value in enumerate(code):
            probes = masks ^ value
            for first, end in zip(self._first[at, probes], self._first[at, probes.astype(int) + 1]):
                found[self._order[first:end, at]] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self._codes[places] ^ code).sum(axis=1) <= radius]


def _close_masks(errors: int) -> np.ndarray:
    """All changes of up to ``errors`` bits of a substring."""
    bits = range(SUBSTRING_BITS)
    return np.array([sum(1 << bit for bit in chosen) for count in range(min(errors, SUBSTRING_BITS) + 1) for chosen in combinations(bits, count)], np.uint8)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and every component a finite number."""
    bad = F.exists(vector, lambda part: part.isNull() | F.isnan(part) | (F.abs(part) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad & F.exists(vector, lambda part: part != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, nearest: int = 10, sample_rows: int = 4_000, share: float = 0.98
) -> DataFrame:
    """The ``nearest`` vectors of each query by Euclidean distance, found approximately.

    ``vectors`` needs ``vec_id`` (long, unique) and ``embedding`` (numbers, of
    one length); other columns are ignored.  Rotation and radius are learned on
    about ``sample_rows`` vectors; every vector is indexed.  ``share`` is the
    part of true neighbours that the radius is to hold.  Vectors that are null,
    zero or hold a null or non-finite component take no part.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance on
    the original vectors); equal distances go by ``vec_id``.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks"))
    vectors = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    sample = sample_by_key(vectors, "vec_id", sample_rows).select("vec_id", "embedding").toPandas().sort_values("vec_id")["embedding"]
    schema = "query_id long, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = np.stack(sample.to_list())
    padding = -drawn.shape[1] % SUBSTRING_BITS
    drawn = np.pad(drawn, ((0, 0), (0, padding)))
    centre, rotation = learn_rotation(drawn)
    radius = learn_radius(drawn, binary_codes(drawn, centre, rotation), nearest, share)

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        """Search one shard for one block of queries."""
        queries, stored = rows[rows["asks"]], rows[~rows["asks"]]
        if not len(queries) or not len(stored):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
        ids = stored["vec_id"].to_numpy()
        order = np.argsort(ids)
        ids, values = ids[order], np.stack(stored["embedding"].to_list())[order]
        codes = binary_codes(np.pad(values, ((0, 0), (0, padding))), centre, rotation)
        index = SubstringIndex(codes)
        found: tuple[list, ...] = ([], [], [])
        asked = np.stack(queries["embedding"].to_list())
        asked_codes = binary_codes(np.pad(asked, ((0, 0), (0, padding))), centre, rotation)
        for query_id, vector, code in zip(queries["vec_id"], asked, asked_codes):
            places = index.within(code, radius)
            places = places[ids[places] != query_id]
            if len(places) < nearest:
                places = np.flatnonzero(ids != query_id)
            distances = np.sqrt(((values[places] - vector) ** 2).sum(axis=1))
            best = np.argsort(distances, kind="stable")[:nearest]
            found[0].append(np.full(len(best), query_id))
            found[1].append(ids[places[best]])
            found[2].append(distances[best])
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, found))))

    size = vectors.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = size[0] // SHARD_VECTORS + 1, size[1] // BLOCK_QUERIES + 1
    own = lambda parts: F.expr(f"pmod(xxhash64(vec_id), {parts})")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))
    stored = vectors.select("vec_id", "embedding", F.lit(False).alias("asks"), own(shards).alias("shard"), each(blocks).alias("block"))
    asking = vectors.where("asks").select("vec_id", "embedding", "asks", each(shards).alias("shard"), own(blocks).alias("block"))
    answers = stored.unionByName(asking).groupBy("shard", "block").applyInPandas(answer, schema)
    ranked = answers.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"))
    return ranked.where(F.col("rank") <= nearest).select("query_id", F.col("rank").cast("int"), "vec_id", "score")
