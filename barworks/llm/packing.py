"""Packing tokenised documents into as few training sequences as possible.

Only the number of pieces of each length matters for how sequences are filled,
so the plan is made from a histogram of at most 4096 lengths, however large the
corpus is.  The plan is a set of patterns (lengths that share a sequence) and
how often each is used.  The linear program over all patterns is solved by
multiplicative weights: lengths that are still short of patterns gain value,
and a knapsack finds the most valuable patterns.  Rounded down, they place most
pieces; a best-fit pass places the rest.

Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.byte_pairs import shared_encoder, text_groups
from barworks.llm.storage import keep

#: Share of a length's pieces that one round of the solver may cover.
STEP = 0.25
#: Pieces of one length that are ranked in one task.
RANKED_ROWS = 50_000


def _knapsack(values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The best total value for every capacity, and one length that it uses (0: none)."""
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    backwards = np.zeros(capacity + 1)
    for room in range(1, capacity + 1):
        backwards[capacity - room + 1] = best[room - 1]
        totals = values[1 : room + 1] + backwards[capacity - room + 1 : capacity + 1]
        at = int(totals.argmax())
        if totals[at] > best[room - 1]:
            best[room], pick[room] = totals[at], at + 1
        else:
            best[room], pick[room] = best[room - 1], -1
    return best, pick


def _pattern(pick: np.ndarray, first: int, room: int) -> Counter:
    pattern = Counter([first])
    while room > 0 and pick[room]:
        if pick[room] < 0:
            room -= 1
        else:
            pattern[int(pick[room])] += 1
            room -= int(pick[room])
    return pattern


def _fractional_patterns(counts: np.ndarray, capacity: int) -> Iterator[tuple[dict[tuple, float], float]]:
    """Patterns with how often to use them, and a bound that no plan can beat, after each round.

    A round prices every length, finds the most valuable patterns at these prices
    and uses them a little more.  Lengths that are covered better than others
    then lose value.  No length is covered by more than ``STEP`` of its pieces in
    one round, or prices would swing.  By linear-programming duality, the value
    of all pieces over that of the best pattern is a lower bound.
    """
    present = np.flatnonzero(counts)
    pieces = counts[present]
    values = np.where(counts > 0, np.arange(capacity + 1) / capacity, -1.0)
    use: dict[tuple, float] = {}
    covered = np.zeros(capacity + 1)
    bound = 0.0
    while len(present):
        best, pick = _knapsack(values, capacity)
        bound = max(bound, float(values[present] @ pieces / best[capacity]))
        worth = values[present] + best[capacity - present]
        found = {}
        crowd = np.zeros(capacity + 1)
        for length in present[worth >= 0.995 * best[capacity]].tolist():
            pattern = _pattern(pick, length, capacity - length)
            amount = min(counts[part] / times for part, times in pattern.items())
            found[tuple(sorted(pattern.items(), reverse=True))] = amount
            for part, times in pattern.items():
                crowd[part] += amount * times / counts[part]
        for pattern, amount in found.items():
            amount *= STEP / max(1.0, *(crowd[part] for part, _ in pattern))
            use[pattern] = use.get(pattern, 0.0) + amount
            for part, times in pattern:
                covered[part] += amount * times
        share = covered[present] / pieces
        values[present] = present / capacity * np.exp(share.mean() - share)
        yield {pattern: amount / share.mean() for pattern, amount in use.items()}, bound


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple, int]]:
    """Place the longest pieces first, each where the least room stays; equal sequences are one entry."""
    open_by_room: dict[int, list[tuple[tuple, int]]] = {}
    rooms = np.zeros(capacity + 1, bool)

    def put(content: tuple, times: int, room: int) -> None:
        open_by_room.setdefault(room, []).append((content, times))
        rooms[room] = True

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fitting = np.flatnonzero(rooms[length:])
            if not len(fitting):
                many = min(capacity // length, left)
                put(((length, many),), left // many, capacity - many * length)
                left %= many
                continue
            room = length + int(fitting[0])
            content, times = open_by_room[room].pop()
            rooms[room] = bool(open_by_room[room])
            many = min(room // length, max(left // times, 1))
            used = min(times, left // many)
            if used < times:
                put(content, times - used, room)
            put((*content, (length, many)), used, room - many * length)
            left -= used * many
    return [entry for entries in open_by_room.values() for entry in entries]


def _rounded(patterns: dict[tuple, float], counts: np.ndarray, capacity: int) -> list[tuple[tuple, int]]:
    """Use each pattern a whole number of times, and place what is left by best fit."""
    left, plan = counts.copy(), []
    for pattern, amount in sorted(patterns.items(), key=lambda entry: (-entry[1], entry[0])):
        times = min(int(amount), *(int(left[length]) // many for length, many in pattern))
        if times > 0:
            plan.append((pattern, times))
            for length, many in pattern:
                left[length] -= times * many
    return plan + _best_fit(left, capacity)


def plan_sequences(counts: np.ndarray, capacity: int, rounds: int = 128, gap: float = 0.001) -> list[tuple[tuple, int]]:
    """Patterns, as pairs of length and number, and how many sequences follow each.

    ``counts[n]`` is the number of pieces of length ``n``, up to ``capacity``.
    The linear program is solved until a plan needs at most ``gap`` more
    sequences than the bound that no plan can beat, or for ``rounds`` rounds.
    Plans are made after 1, 2, 4, 8 and so on of them, and the best one is kept,
    so more rounds never give more sequences.
    """
    counts = counts.astype(np.int64)
    full = [(((capacity, 1),), int(counts[capacity]))] if counts[capacity] else []
    counts[capacity] = 0
    least = -(-int(counts @ np.arange(capacity + 1)) // capacity)
    best: list[tuple[tuple, int]] = []
    size = np.inf
    for number, (patterns, bound) in enumerate(_fractional_patterns(counts, capacity), 1):
        least = max(least, int(np.ceil(bound - 1e-6)))
        if number & (number - 1) == 0:
            plan = _rounded(patterns, counts, capacity)
            if sum(times for _, times in plan) < size:
                best, size = plan, sum(times for _, times in plan)
        if number >= rounds or size <= least * (1 + gap):
            break
    return full + best


def _places(plan: list[tuple[tuple, int]]) -> np.ndarray:
    """Rows of length, first rank, first sequence and offset: ranks from there on fill consecutive sequences."""
    rows, used, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for length, many in pattern:
            for _ in range(many):
                rows.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def token_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise each text, end it with ``end_id`` and cut what is longer than ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        end = np.array([end_id], np.int32)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, texts in text_groups(batch.column(1)):
                out: list[tuple] = []
                for doc_id, tokens in zip(ids[row:], encoder.encode(texts)):
                    tokens = np.concatenate([tokens, end]).astype("<u4")
                    for piece, start in enumerate(range(0, len(tokens), capacity)):
                        part = tokens[start : start + capacity]
                        out.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
                columns = [pa.array(column, pa.int32() if at == 1 else pa.int64()) for at, column in enumerate(zip(*out))]
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and NULL
    counts as empty text, which still has its end token.  Returns one row for
    each piece of a document: ``doc_id``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``.
    """
    pieces = keep(token_pieces(docs, definition, capacity, end_id))
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():
        counts[length] = number
    places = _places(plan_sequences(counts, capacity))
    first = np.searchsorted(places[:, 0], np.arange(capacity + 2))

    buckets = int(counts.max()) // RANKED_ROWS + 1
    dealt = pieces.withColumn("bucket", F.expr(f"pmod(xxhash64(doc_id, piece), {buckets})"))
    sizes = dealt.groupBy("length", "bucket").count().withColumnRenamed("count", "size")
    before = F.expr("coalesce(sum(size) OVER (PARTITION BY length ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    ranked = dealt.withColumn(
        "row", F.expr("row_number() OVER (PARTITION BY length, bucket ORDER BY doc_id, piece, ids_crc32) - 1")
    ).join(sizes.select("length", "bucket", before.alias("before")), ["length", "bucket"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ranked = ranked.select(*columns, (F.col("row") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.zeros(len(rank), np.int64)
            for value in np.unique(length).tolist():
                own = length == value
                starts = places[first[value] : first[value + 1], 1]
                at[own] = first[value] + np.searchsorted(starts, rank[own], side="right") - 1
            sequence = places[at, 2] + rank - places[at, 1]
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(places[at, 3])], [*columns, "sequence_id", "offset"])

    return ranked.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
