"""Near-duplicate documents by SimHash fingerprints and a table of pivot distances.

A document's fingerprint has 64 bits; each tells what most of its word shingles'
hashes have there.  Documents whose fingerprints differ in few bits are linked.

For each distinct fingerprint the Hamming distances to some reference
fingerprints, the pivots, are computed once.  By the triangle inequality, two
fingerprints at distance ``d`` have distances to any pivot that differ by ``d``
at most, so a pair is discarded as soon as one of them differs by more.  What
is left is verified on the fingerprints themselves.

Distances to pivots alone hardly tell where to look for partners: those of
unrelated fingerprints all lie close to 32.  So the table is cut up first.  The
64 bits are split into some more parts than may differ, and each choice of parts
that a close pair must agree in gives one key.  Only fingerprints with a common
key meet.  With more fingerprints the bits are split into more parts, which
makes the keys longer and keeps the number of partners the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.components import connected_components
from barworks.llm.storage import store
from barworks.llm.tiles import block_pairs, deal, to_compare, whole_tiles
from barworks.llm.words import BLANK, slices, split_words

HASH_SEED = 42
BITS = 64
#: Shingles hashed at a time, so that memory does not grow with a document.
PIECE = 1 << 16
#: Partners an unrelated fingerprint may meet under one key.
PARTNERS = 64
#: Every two pivots, rows of a Hadamard matrix, differ in half of the bits, so their distances tell different things.
PIVOTS = np.array(
    [sum(((row & bit).bit_count() & 1) << bit for bit in range(BITS)) for row in range(1, 64, 4)], np.uint64
)
COMPARED_ROWS = 256

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _fingerprints(width: int):
    """SimHash of each text; a text of fewer than ``width`` words is one shingle."""
    digest = xxhash.xxh64_intdigest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, edges in slices(batch.column(1)):
                words = split_words(data, edges)
                lengths = words.ends - words.starts
                # The same words with one space after each, in lower case.
                ends = np.cumsum(lengths + 1)
                packed = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
                gaps = np.ones(len(packed), bool)
                gaps[ends - 1] = False
                packed[gaps] = _FOLD[data[~BLANK[data]]]
                text = packed.tobytes()
                starts, ends = ends - lengths - 1, ends - 1

                counts = words.counts
                rows = np.repeat(np.arange(len(counts)), np.maximum(counts - width + 1, np.minimum(counts, 1)))
                first = words.bounds[rows] + np.arange(len(rows)) - np.searchsorted(rows, rows)
                last = first + np.minimum(counts[rows], width) - 1
                ones = np.zeros((len(counts), BITS), np.int64)
                for at in range(0, len(rows), PIECE):
                    begin, stop = starts[first[at : at + PIECE]].tolist(), ends[last[at : at + PIECE]].tolist()
                    hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in zip(begin, stop)), "<u8", len(begin))
                    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    own, heads = np.unique(rows[at : at + PIECE], return_index=True)
                    ones[own] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
                most = 2 * ones > np.bincount(rows, minlength=len(counts))[:, None]
                prints = np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()
                yield pa.record_batch([batch.column(0)[row:end], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return run


def key_masks(count: int, distance: int) -> list[int]:
    """Sets of bits, one of which any two fingerprints within ``distance`` agree in.

    The more fingerprints there are, the more bits each set has.
    """
    parts = distance + 1
    while parts < BITS // 2 and count >> (BITS * (parts - distance) // parts) > PARTNERS:
        parts += 1
    edges = [BITS * part // parts for part in range(parts + 1)]
    bits = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(bits, parts - distance)]


def _keys(masks: list[int]):
    """One row for each fingerprint and mask, with the distances to all pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            table = np.bitwise_count(prints[:, None] ^ PIVOTS)
            distances = pa.Array.from_buffers(pa.binary(len(PIVOTS)), len(prints), [None, pa.py_buffer(table)]).cast(pa.binary())
            for number, mask in enumerate(masks):
                part = pa.array((prints & np.uint64(mask)).view(np.int64))
                columns = [pa.array(np.full(len(prints), number, np.int32)), part, *batch.columns, distances]
                yield pa.record_batch(columns, ["mask", "part", "fingerprint", "node", "distances"])

    return run


def _join(labels: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
    """Give linked rows the same label, that of the first row they are joined to."""
    while len(one):
        a, b = labels[one], labels[two]
        apart = a != b
        one, two = one[apart], two[apart]
        labels[np.maximum(a, b)[apart]] = np.minimum(a, b)[apart]
        while not np.array_equal(labels, labels[labels]):
            labels[:] = labels[labels]


def _links(distance: int):
    """Links between the fingerprints of each tile, as few as hold its groups together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_tiles(batches):
            tiles, nodes = batch.column("tile").to_numpy(), batch.column("node").to_numpy()
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            table = np.frombuffer(b"".join(batch.column("distances").to_pylist()), np.uint8).reshape(-1, len(PIVOTS)).astype(np.int8)
            labels = np.arange(len(tiles))
            for left, right in block_pairs(tiles, COMPARED_ROWS):
                one, two = np.nonzero(to_compare(batch, left, right))
                one, two = one + left.start, two + right.start
                for pivot in range(len(PIVOTS)):
                    near = np.abs(table[one, pivot] - table[two, pivot]) <= distance
                    one, two = one[near], two[near]
                near = np.bitwise_count(prints[one] ^ prints[two]) <= distance
                _join(labels, one[near], two[near])
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.record_batch([pa.array(nodes[labels[moved]]), pa.array(nodes[moved])], ["a", "b"])

    return run


def similar_fingerprints(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``distance`` bits.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Shingles are ``width`` words in a row, A-Z lower-cased, and count as often
    as they occur.  Returns one row per document: ``doc_id``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest document
    reachable over links.  NULL, empty and blank texts have the fingerprint
    zero and are linked like any other; repeated rows stay; rows without a
    ``doc_id`` take no part.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    prints = store(docs.mapInArrow(_fingerprints(width), "doc_id long, fingerprint long"))
    nodes = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    masks = key_masks(nodes.count(), distance)
    keys = nodes.mapInArrow(_keys(masks), "mask int, part long, fingerprint long, node long, distances binary")
    keys = keys.select(F.xxhash64("mask", "part").alias("key"), "fingerprint", "node", "distances")
    links = deal(keys, "fingerprint").mapInArrow(_links(distance), "a long, b long")
    parts = connected_components(links)
    groups = nodes.join(parts, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
