"""Removal of passages that an earlier document already holds.

A passage of 13 words or more that also occurs in a document with a smaller id
is removed.  Suffix automata of the earlier text decide which words go: a
document is streamed through them, and wherever the longest known run that ends
at a word reaches the threshold, the words of that run are marked.

One automaton of all text would neither fit into memory nor could it be sent to
every task, so the text is dealt into shards such that equal passages meet.
Each run of 13 words has an anchor, eight words in a row within it.  Its two
words with the smallest hash tell which eight (see ``_stretches``).  Equal runs
have equal anchors, and neighbouring runs mostly share one, so a document falls
into stretches of one anchor each.

Most repeated text lies in stretches that are equal as a whole.  These are found
by a hash of their words, and all but the one in the smallest document go.  Only
where an anchor stands in different stretches are words compared: one stretch of
each kind is sent, and each anchor's stretches get an automaton of their own.

A stretch that a task has met before, in a smaller document, is known to go at
once.  It is sent to any task but its anchor's, so widespread passages and large
groups of copies are spread over all tasks.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.automaton import SuffixAutomaton
from barworks.llm.words import Words, mix, power_tables, run_hashes, slices, split_words, whole_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ANCHOR_WORDS = 8
#: Stretches a task remembers; forgetting some only costs traffic.
REMEMBERED = 1 << 17


def _stretches(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut documents into stretches of runs with one anchor.

    Returns each stretch's anchor, document, first word and end word.
    """
    runs = whole_runs(words.bounds, width)
    if not len(runs):
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 3
    size = min(ANCHOR_WORDS, width)
    choices = width - size + 1
    lead = 1 + (size - 1) % choices
    # Where the leading words stand in the run, modulo the number of possible
    # places, is where the anchor starts.  It then stays put for longer than a
    # smallest hash of eight words would, so there are fewer stretches.
    short = run_hashes(hashes, lead)
    least, place = short[runs], np.zeros(len(runs), np.int64)
    for step in range(1, width - lead + 1):
        other = short[runs + step]
        better = other < least
        least[better] = other[better]
        place[better] = step
    anchors = run_hashes(hashes, size)[runs + place % choices]
    rows = np.searchsorted(words.bounds, runs, side="right") - 1
    new = np.ones(len(runs), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(runs)) - 1
    return anchors[first], rows[first], runs[first], runs[last] + width


def _content_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each run of words."""
    up, down = power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))


def _places(width: int):
    """Every stretch with its anchor and a hash of its words; known repeats come without an anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, edges in slices(batch.column(1)):
                words = split_words(data, edges)
                hashes = words.hashes()
                anchors, rows, starts, stops = _stretches(words, hashes, width)
                contents = _content_hashes(hashes, starts, stops)
                owners = ids[row + rows]
                if len(seen) > REMEMBERED:
                    seen.clear()
                repeated = np.zeros(len(owners), bool)
                order = np.argsort(owners, kind="stable")
                for at, content, owner in zip(order.tolist(), contents[order].tolist(), owners[order].tolist()):
                    if seen.setdefault(content, owner) < owner:
                        repeated[at] = True
                    else:
                        seen[content] = owner
                first = words.bounds[rows]
                columns = [
                    pa.array(anchors.view(np.int64), mask=repeated),
                    pa.array(contents.view(np.int64), mask=repeated),
                    *map(pa.array, (owners, starts - first, stops - first)),
                ]
                yield pa.record_batch(columns, ["anchor", "content", "doc_id", "first", "stop"])

    return run


def _verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeats from stretches whose words have to be compared, and drop all others.

    Rows come by anchor, content and document.  Repeats lose their anchor.
    """
    anchor = content = owner = None
    waiting: list[tuple] = []
    for batch in batches:
        yield batch.filter(batch.column(0).is_null()).select(["anchor", "doc_id", "first", "stop"])
        batch = batch.filter(batch.column(0).is_valid())
        # Most anchors stand in one place only; at the ends of a batch that is not known yet.
        same = np.diff(batch.column(0).to_numpy()) == 0
        met = np.append(True, same) | np.append(same, True) if batch.num_rows else np.zeros(0, bool)
        met[-1:] = True
        out: list[tuple] = []
        for key, print_, doc_id, first, stop in zip(*(column.to_pylist() for column in batch.filter(pa.array(met)).columns)):
            if key != anchor:
                anchor, content, owner, waiting, compared = key, print_, doc_id, [], False
            elif print_ != content:
                content, owner, compared = print_, doc_id, True
                out += waiting
                waiting = []
            if doc_id != owner:
                out.append((None, doc_id, first, stop))
            elif compared:
                out.append((key, doc_id, first, stop))
            else:
                waiting.append((key, doc_id, first, stop))
        if out:
            yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*out)], ["anchor", "doc_id", "first", "stop"])


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches listed beside each text, those with an anchor with their words' hashes."""
    for batch in batches:
        ids, lists = batch.column(0).to_pylist(), batch.column(2)
        for row, end, data, edges in slices(batch.column(1)):
            words = split_words(data, edges)
            hashes = words.hashes()
            out: tuple[list, ...] = ([], [], [], [], [])
            for at in range(row, end):
                base = int(words.bounds[at - row])
                for stretch in sorted(lists[at].as_py(), key=lambda stretch: stretch["first"]):
                    anchor, first, stop = stretch["anchor"], stretch["first"], stretch["stop"]
                    if anchor is not None:
                        content = hashes[base + first : base + stop].tobytes()
                    elif out[0] and out[0][-1] is None and out[1][-1] == ids[at] and out[3][-1] >= first:
                        out[3][-1] = max(out[3][-1], stop)
                        continue
                    else:
                        content = None
                    for column, value in zip(out, (anchor, ids[at], first, stop, content)):
                        column.append(value)
            columns = [*(pa.array(column, pa.int64()) for column in out[:4]), pa.array(out[4], pa.binary())]
            yield pa.record_batch(columns, ["anchor", "doc_id", "first", "stop", "words"])


def _known_spans(width: int):
    """Stream each anchor's stretches, by document, through the automaton of the earlier ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor = owner = known = None
        waiting: list[list[int]] = []
        for batch in batches:
            out: tuple[list, ...] = ([], [], [])
            for key, doc_id, first, stop, content in zip(*(column.to_pylist() for column in batch.columns)):
                if key != anchor:
                    anchor, owner, known, waiting = key, doc_id, None, []
                elif doc_id != owner:
                    if waiting:
                        known = known or SuffixAutomaton()
                        for items in waiting:
                            known.add(items)
                    owner, waiting = doc_id, []
                if content is None:
                    spans = [(first, stop)]
                else:
                    items = np.frombuffer(content, np.uint64).tolist()
                    spans = []
                    fresh = True
                    if known:
                        lengths = np.fromiter(known.matches(items), np.int64, len(items))
                        ends = np.flatnonzero(lengths >= width)
                        fresh = len(ends) < len(items) - width + 1
                        for end in ends.tolist():
                            begin = first + end + 1 - int(lengths[end])
                            if spans and begin <= spans[-1][1]:
                                spans[-1] = (min(begin, spans[-1][0]), first + end + 1)
                            else:
                                spans.append((begin, first + end + 1))
                    if fresh:
                        waiting.append(items)
                for begin, end in spans:
                    for column, value in zip(out, (doc_id, begin, end)):
                        column.append(value)
            yield pa.record_batch([pa.array(x, pa.int64()) for x in out], ["doc_id", "first", "stop"])

    return run


def _widen(stay: np.ndarray, text: str, whole: list[tuple[int, int]]) -> None:
    """Where a part of one of the ``whole`` spans of characters goes, let all of its words go."""
    places = [found.span() for found in WORD.finditer(text)]
    starts, ends = [start for start, _ in places], [end for _, end in places]
    for start, end in whole:
        words = slice(bisect_right(ends, start), bisect_left(starts, end))
        if not stay[words].all():
            stay[words] = False


def _without_spans(undivided: Callable[[pa.Array], Iterable[list[tuple[int, int]]]] | None):
    """Take the marked words out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            texts, marked = batch.column("text"), batch.column("spans")
            cut = texts.filter(marked.is_valid())
            whole = iter(undivided(cut) if undivided else repeat([], len(cut)))
            for text, spans in zip(texts, marked.to_pylist()):
                words = (text.as_py() or "").encode().split()
                kept = words
                if spans is not None:
                    stay = np.ones(len(words), bool)
                    for span in spans:
                        stay[span["first"] : span["stop"]] = False
                    if units := next(whole):
                        _widen(stay, text.as_py(), units)
                    kept = [words[at] for at in np.flatnonzero(stay).tolist()]
                left = b" ".join(kept)
                remains = text.as_py() if len(kept) == len(words) else left.decode()
                values = len(words), len(words) - len(kept), hashlib.sha256(left).hexdigest(), remains
                for column, value in zip(out, values):
                    column.append(value)
            columns = [batch.column("doc_id"), pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2]), pa.array(out[3], pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return run


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 13,
    undivided: Callable[[pa.Array], Iterable[list[tuple[int, int]]]] | None = None,
) -> DataFrame:
    """Remove every word within ``width`` consecutive words that an earlier document holds.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored.  Passages are looked up in the texts as given, not in what is left
    of them.  Returns one row per document: ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and
    ``kept_text`` (those words, or the text as it was if it kept them all).  NULL and empty texts have no words; repeats within one
    document stay; rows without a ``doc_id`` take no part.

    ``undivided`` may find spans of characters in each of some texts that must
    not be cut, such as secrets: if a part of one goes, all of its words go.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    apart = F.coalesce("anchor", F.xxhash64("doc_id", "first"))
    places = docs.mapInArrow(_places(width), "anchor long, content long, doc_id long, first long, stop long")
    listed = (
        places.repartition(apart)
        .sortWithinPartitions("anchor", "content", "doc_id")
        .mapInArrow(_verdicts, "anchor long, doc_id long, first long, stop long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "first", "stop")).alias("stretches"))
    )
    stretches = docs.join(listed, "doc_id").mapInArrow(
        _with_words, "anchor long, doc_id long, first long, stop long, words binary"
    )
    spans = (
        stretches.repartition(apart)
        .sortWithinPartitions("anchor", "doc_id", "first")
        .mapInArrow(_known_spans(width), "doc_id long, first long, stop long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "stop")).alias("spans"))
    )
    return docs.join(spans, "doc_id", "left").mapInArrow(
        _without_spans(undivided), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
