"""Quality rules as a cascade: cheap rules that reject much run first.

A document is kept if no rule rejects it, so the order of the rules changes
the cost and never the outcome.  Each rule's cost and the share it rejects are
measured on a sample, and the rules run by rejection per cost.  Documents that
one rule rejects are taken out of the batch before the next rule looks at it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm import statistics as st
from barworks.llm.storage import sample_by_key
from barworks.llm.words import Words, slices, split_words


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells for the words of some documents which of them fail."""

    name: str
    rejects: Callable[[Words], np.ndarray]


#: Texts with few words, or made up mostly of repeated passages.
BASE_RULES = (
    Rule("few_words", lambda words: words.counts < 20),
    Rule("repeated_passages", lambda words: 100 * st.repeated_words(words) > 30 * words.counts),
)

#: Forms that running text does not take: lists of symbols, shouting, stuttering, glued or broken words.
FORM_RULES = (
    Rule("symbols", lambda words: 10 * st.symbols(words) > 3 * words.counts),
    Rule("capitals", lambda words: 10 * st.upper_letters(words) > 6 * np.maximum(st.letters(words), 1)),
    Rule("exclamations", lambda words: 2 * st.exclamations(words) > words.counts),
    Rule("stuttering", lambda words: 10 * st.following_repeats(words) > 3 * words.counts),
    Rule("repeated_lines", lambda words: 10 * st.repeated_lines(words) > 6 * st.full_lines(words)),
    Rule("short_words", lambda words: st.word_characters(words) < 2 * words.counts),
    Rule("glued_words", lambda words: st.word_characters(words) > 30 * words.counts),
)


def _subset(words: Words, rows: np.ndarray) -> Words:
    """The words of some of the documents only."""
    pieces = [words.data[words.edges[row] : words.edges[row + 1]] for row in rows]
    edges = np.concatenate([[0], np.cumsum([len(piece) for piece in pieces])]).astype(np.int64)
    return split_words(np.concatenate(pieces) if pieces else words.data[:0], edges)


def _measure(rules: Sequence[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, edges in slices(batch.column(0)):
                words = split_words(data, edges)
                rejected, seconds = [], []
                for rule in rules:
                    begin = time.perf_counter()
                    rejected.append(int(rule.rejects(words).sum()))
                    seconds.append(time.perf_counter() - begin)
                columns = [pa.array([rule.name for rule in rules]), pa.array(rejected, pa.int64()), pa.array(seconds)]
                yield pa.record_batch(columns, ["rule", "rejected", "seconds"])

    return run


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 1000) -> list[Rule]:
    """Sort rules by rejected documents per second, as measured on about ``sample_rows`` texts.

    ``docs`` needs ``doc_id`` and ``text``.
    """
    measured = sample_by_key(docs, "doc_id", sample_rows).select(F.col("text").cast("string")).mapInArrow(
        _measure(rules), "rule string, rejected long, seconds double"
    )
    totals = {row[0]: row[1] for row in measured.groupBy("rule").agg(F.expr("sum(rejected) / (sum(seconds) + 1e-9)")).collect()}
    return sorted(rules, key=lambda rule: -totals.get(rule.name, 0.0))


def _cascade(base: Sequence[Rule], ordered: Sequence[Rule], measures: dict[str, Callable[[Words], np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, edges in slices(batch.column(1)):
                words = split_words(data, edges)
                columns = [batch.column(0)[row:end]]
                columns += [pa.array(measure(words).astype(np.int64)) for measure in measures.values()]
                failed = np.zeros(end - row, bool)
                for rule in base:
                    failed |= rule.rejects(words)
                left, kept = np.arange(end - row), ~failed
                for rule in ordered:
                    if not kept.all():
                        left = left[kept]
                        words = _subset(words, np.flatnonzero(kept))
                    if not len(left):
                        break
                    kept = ~rule.rejects(words)
                passed = np.zeros(end - row, bool)
                passed[left[kept[: len(left)]]] = True
                yield pa.record_batch([*columns, pa.array(failed), pa.array(passed)], ["doc_id", *measures, "base_failed", "kept"])

    return run


MEASURES = {
    "n_words": st.word_count,
    "word_chars": st.word_characters,
    "n_symbols": st.symbols,
    "n_dup_lines": st.repeated_lines,
    "n_repeat_words": st.repeated_words,
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = FORM_RULES,
    measures: dict[str, Callable[[Words], np.ndarray]] = MEASURES,
) -> DataFrame:
    """Decide for every document whether its text is worth keeping.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, one column for each of ``measures``, ``base_failed`` (one of
    the base rules rejects the text) and ``kept`` (no rule does).  NULL and
    empty texts have no words and fail.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = ", ".join(f"{name} long" for name in measures)
    return docs.mapInArrow(
        _cascade(BASE_RULES, order_rules(docs, rules), measures),
        f"doc_id long, {counts}, base_failed boolean, kept boolean",
    )
