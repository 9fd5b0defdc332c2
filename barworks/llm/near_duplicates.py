"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each document becomes a signature of 40 MinHash values of 16 bits, cut into ten
chunks of four.  Two signatures that differ in fewer than 20 values differ in at
most one value of some chunk (pigeonhole), so a document is indexed ten times
four times: under each chunk with each one of its values left out.  Every pair
within that distance therefore shares a key.  Pairs further apart are found with
a probability that falls with the distance; for a pair whose similarity is
exactly 0.75, about one in a million is missed.

Links are confirmed on the full sets of shingles, never on signatures.

Groups of copies can be huge, so pairs within a group are never listed:

* documents with equal sets are one node, found by a plain aggregate;
* the members of a key are first compared with its smallest member only, which
  joins most groups into one component;
* members still apart are compared in blocks of bounded size, and members of
  the component that dominates a key are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.components import connected_components
from barworks.llm.shingles import shingle_hashes, signatures
from barworks.llm.storage import store
from barworks.llm.words import mix, slices, split_words

CHUNKS, CHUNK_VALUES = 10, 4
SIGNATURE_VALUES = CHUNKS * CHUNK_VALUES
#: Pairs at similarity 0.75 differ in 10 values of 40 on average; more than 23 has a chance of one in a million.
FAR_VALUES = 23
#: Long one-bit signatures rule out pairs before their sets are compared: at similarity 0.75 an eighth of the bits differ.
SKETCH_BITS = 2048
#: Five standard deviations above the mean, a chance of one in a million.
FAR_BITS = int(SKETCH_BITS / 8 + 5 * (SKETCH_BITS * 7 / 64) ** 0.5)
BLOCK_MEMBERS = 512


def _fixed(rows: np.ndarray) -> pa.Array:
    """Rows of a two-dimensional array as a binary column."""
    rows = np.ascontiguousarray(rows)
    width = rows.dtype.itemsize * rows.shape[1]
    edges = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges), pa.py_buffer(rows)])


def _rows(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The inverse of ``_fixed``."""
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros((0, width), kind)
    first = np.frombuffer(offsets, np.int32)[column.offset]
    return np.frombuffer(data, kind, len(column) * width, int(first)).reshape(len(column), width)


def _sums(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each document's hashes modulo 2**64, the same in any batch."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _summaries(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, edges in slices(batch.column(1)):
                shingles, bounds = shingle_hashes(split_words(data, edges), width)
                prints = [_sums(part, bounds).view(np.int64) for part in (shingles, mix(shingles))]
                values = np.zeros((end - row, SIGNATURE_VALUES), np.uint16)
                values[np.diff(bounds) > 0] = signatures(shingles, bounds, SIGNATURE_VALUES)
                columns = [batch.column(0)[row:end], pa.array(np.diff(bounds)), *map(pa.array, prints), _fixed(values)]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "print_a", "print_b", "signature"])

    return run


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every chunk of a signature with each one of its values left out, as a 64-bit key."""
    for batch in batches:
        values = _rows(batch.column(1), np.uint16, SIGNATURE_VALUES).astype(np.uint64)
        ids = batch.column(0)
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK_VALUES):
                key = np.full(len(values), chunk * CHUNK_VALUES + left_out, np.uint64)
                for value in range(CHUNK_VALUES):
                    if value != left_out:
                        key = (key << np.uint64(16)) | values[:, chunk * CHUNK_VALUES + value]
                yield pa.record_batch([pa.array(key.view(np.int64)), ids], ["key", "node"])


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, edges in slices(batch.column(1)):
                shingles, bounds = shingle_hashes(split_words(data, edges), width)
                full = np.diff(bounds) > 0
                bits = np.zeros((end - row, SKETCH_BITS // 8), np.uint8)
                bits[full] = np.packbits(signatures(shingles, bounds, SKETCH_BITS) & 1, axis=1)
                ends = pa.py_buffer((bounds * 8).astype(np.int32))
                sets = pa.Array.from_buffers(pa.binary(), end - row, [None, ends, pa.py_buffer(shingles)])
                yield pa.record_batch([batch.column(0)[row:end], sets, _fixed(bits)], ["node", "shingles", "bits"])

    return run


def _confirm(percent: int):
    """Keep the pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            for row, (left, right) in enumerate(zip(batch.column(2), batch.column(3))):
                one, two = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
                    continue
                both = np.concatenate([one, two])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                good[row] = 100 * common >= percent * (len(both) - common)
            yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(good))

    return run


def _close_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the members of two blocks by signature.

    A pair that shares several keys is reported under the first of them only.
    """
    places = np.arange(CHUNK_VALUES)
    for batch in batches:
        for row in range(batch.num_rows):
            first_key = (batch.column(0)[row].as_py() >> 48) & 0xFFFF
            sides = []
            for name in ("left", "right"):
                members = batch.column(name)[row].values
                sides.append(
                    (
                        members.field("node").to_numpy(),
                        members.field("component").to_numpy(),
                        _rows(members.field("signature"), np.uint16, SIGNATURE_VALUES),
                        _rows(members.field("bits"), np.uint64, SKETCH_BITS // 64),
                    )
                )
            (nodes, parts, values, bits), (others, other_parts, other_values, other_bits) = sides
            found = [], []
            for at in range(len(nodes)):
                apart = parts[at] != other_parts
                if batch.column("same")[row].as_py():
                    apart[: at + 1] = False
                near = np.flatnonzero(apart)
                near = near[np.bitwise_count(other_bits[near] ^ bits[at]).sum(axis=1) <= FAR_BITS]
                if not len(near):
                    continue
                equal = other_values[near] == values[at]
                by_chunk = equal.reshape(len(near), CHUNKS, CHUNK_VALUES)
                missing = by_chunk.sum(axis=2)[:, :, None] - by_chunk[:, :, places]
                shared = (missing == CHUNK_VALUES - 1).reshape(len(near), -1)
                near = near[(shared.argmax(axis=1) == first_key) & (equal.sum(axis=1) >= SIGNATURE_VALUES - FAR_VALUES)]
                found[0].append(np.full(len(near), nodes[at]))
                found[1].append(others[near])
            if found[0]:
                yield pa.record_batch([pa.array(np.concatenate(side)) for side in found], ["a", "b"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("two"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "one", "two")
    return joined.mapInArrow(_confirm(percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of word shingles are at least ``percent`` % alike.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored.  Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest document reachable over links) and ``kept``
    (whether that is the document itself).  NULL, empty and blank texts have no
    shingles and stay alone; rows without a ``doc_id`` take no part.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    summaries = store(
        docs.mapInArrow(
            _summaries(width), "doc_id long, n_shingles long, print_a long, print_b long, signature binary"
        )
    )
    same = ["n_shingles", "print_a", "print_b"]
    nodes = summaries.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    nodes = store(nodes)

    keys = nodes.select("node", "signature").mapInArrow(
        lambda batches: _index_keys(batches), "key long, node long"
    )
    groups = keys.groupBy("key").agg(F.min("node").alias("center"), F.count("*").alias("members")).where("members > 1")
    members = store(keys.join(groups, "key"))

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = store(docs.join(wanted, "doc_id").mapInArrow(_full_sets(width), "node long, shingles binary, bits binary"))

    far = F.expr("node <> center")
    stars = members.where(far).select(F.col("center").alias("a"), F.col("node").alias("b")).distinct()
    links = store(_confirmed(stars, sets, percent))
    parts = connected_components(links)

    labelled = members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = labelled.groupBy("key", "component").agg(F.count("*").alias("size"))
    leading = sizes.groupBy("key").agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts"))
    leading = leading.where("parts > 1").select("key", F.col("top.component").alias("leader"))
    apart = (
        labelled.join(leading, "key")
        .join(nodes.select("node", "signature"), "node")
        .join(sets.select("node", "bits"), "node")
        .withColumn("minor", F.expr("component <> leader"))
        .withColumn("block", F.expr(f"pmod(xxhash64(node), ceil(members / {BLOCK_MEMBERS}))"))
        .groupBy("key", "minor", "block")
        .agg(F.collect_list(F.struct("node", "component", "signature", "bits")).alias("rows"))
    )
    apart = store(apart)
    left = apart.where("minor").select("key", F.col("block").alias("i"), F.col("rows").alias("left"))
    right = apart.select("key", "minor", F.col("block").alias("j"), F.col("rows").alias("right"))
    blocks = left.join(right, "key").where("NOT minor OR i <= j")
    blocks = blocks.select("key", F.expr("minor AND i = j").alias("same"), "left", "right")
    late = store(blocks.mapInArrow(_close_pairs, "a long, b long"))
    more = _confirmed(late, sets, percent)

    parts = connected_components(links.unionAll(more))
    members_of = nodes.join(parts, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return summaries.join(members_of, same, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )
