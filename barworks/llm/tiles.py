"""Comparing the rows that share a key with each other, in pieces of bounded size.

``deal`` sends rows to tiles so that every two rows with a common key meet in
exactly one tile.  A key with few rows is one tile.  The rows of a larger one
are dealt into blocks, and each two blocks make a tile, so no task ever holds
more than two blocks of one key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal(rows: DataFrame, identity: str, block_rows: int = 4096) -> DataFrame:
    """Add ``tile``, ``block`` and ``crossed`` to rows with a long ``key``, sorted by tile in each task.

    ``identity`` names a column that tells the rows of one key apart.  In a
    ``crossed`` tile only rows of different blocks are to be compared, in any
    other all rows.  Rows whose key nobody shares are left out.
    """
    sizes = rows.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return (
        rows.join(sizes, "key")
        .withColumn("blocks", F.ceil(F.col("members") / block_rows).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64(identity), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("tile", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("crossed", F.expr("block <> other"))
        .drop("members", "blocks", "other")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def whole_tiles(batches: Iterator[pa.RecordBatch], rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``tile`` into batches of about ``rows`` rows that cut no tile."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        if sum(part.num_rows for part in waiting) < rows:
            continue
        merged = pa.concat_batches(waiting)
        tiles = merged.column("tile").to_numpy()
        end = int(np.searchsorted(tiles, tiles[-1]))
        if end:
            yield merged.slice(0, end)
        waiting = [merged.slice(end)]
    if waiting:
        yield pa.concat_batches(waiting)


def block_pairs(tiles: np.ndarray, size: int) -> Iterator[tuple[slice, slice]]:
    """Pairs of row ranges, ``size`` rows each, that have a tile in common; ``tiles`` is sorted."""
    for left in range(0, len(tiles), size):
        last = tiles[min(left + size, len(tiles)) - 1]
        for right in range(left, len(tiles), size):
            if tiles[right] > last:
                break
            yield slice(left, min(left + size, len(tiles))), slice(right, min(right + size, len(tiles)))


def to_compare(batch: pa.RecordBatch, left: slice, right: slice) -> np.ndarray:
    """Which rows of two ranges of ``batch`` are to be compared, as a matrix."""
    tiles, blocks = batch.column("tile").to_numpy(), batch.column("block").to_numpy()
    crossed = batch.column("crossed").to_numpy(zero_copy_only=False)
    wanted = tiles[left, None] == tiles[None, right]
    wanted &= ~crossed[left, None] | (blocks[left, None] != blocks[None, right])
    if left == right:
        wanted &= np.tri(*wanted.shape, -1, bool).T
    return wanted
