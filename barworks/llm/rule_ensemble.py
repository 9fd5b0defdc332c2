"""A quality classifier made of readable rules.

Small decision trees are grown on statistics of labelled texts.  Every path
from a root becomes a rule, a conjunction of thresholds.  A logistic model with
an absolute-value penalty gives most rules the weight zero; the few that remain
are compiled into one Spark column expression, so that scoring needs no model
file and no Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm import statistics as st
from barworks.llm.storage import keep, sample_by_key
from barworks.llm.words import Words, slices, split_words

#: Shares of words, letters or lines, so that a long text is judged like a short one.
FEATURES = (
    "words", "word_length", "symbols", "capitals", "digits", "stops", "exclamations",
    "distinct", "stuttering", "repeated_lines", "repeated_words",
)


def _features(words: Words) -> list[np.ndarray]:
    count = np.maximum(words.counts, 1)
    characters = np.maximum(st.word_characters(words), 1)
    return [
        np.log1p(words.counts),
        st.word_characters(words) / count,
        st.symbols(words) / count,
        st.upper_letters(words) / np.maximum(st.letters(words), 1),
        st.digits(words) / characters,
        st.stops(words) / count,
        st.exclamations(words) / count,
        st.distinct_words(words) / np.sqrt(count),
        st.following_repeats(words) / count,
        st.repeated_lines(words) / np.maximum(st.full_lines(words), 1),
        st.repeated_words(words) / count,
    ]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, edges in slices(batch.column(1)):
            columns = [pa.array(values.astype(float)) for values in _features(split_words(data, edges))]
            yield pa.record_batch([batch.column(0)[row:end], *columns], ["doc_id", *FEATURES])


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text; NULL counts as empty."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(_describe, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctions; their sum with ``base`` is the log odds of label 1."""

    base: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self) -> Column:
        """The probability of label 1 as an expression over the feature columns."""
        odds = F.lit(self.base)
        for conditions, weight in self.rules:
            holds = F.lit(True)
            for part in conditions:
                value = F.col(part.feature)
                holds = holds & ((value > part.threshold) if part.above else (value <= part.threshold))
            odds = odds + F.when(holds, weight).otherwise(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def _grow(values: np.ndarray, labels: np.ndarray, rows: np.ndarray, features: np.ndarray, depth: int, path: tuple, paths: set) -> None:
    """Split ``rows`` where the labels' variance falls most, and note the path to each side."""
    if depth == 0 or len(rows) < 20:
        return
    own = labels[rows]
    best = (1e-9, None, None)
    for feature in features:
        column = values[rows, feature]
        cuts = np.unique(np.quantile(column, np.linspace(0.02, 0.98, 33)))
        below = np.searchsorted(cuts, column)
        sizes = np.cumsum(np.bincount(below, minlength=len(cuts) + 1))[:-1]
        sums = np.cumsum(np.bincount(below, own, minlength=len(cuts) + 1))[:-1]
        fits = (sizes >= 5) & (len(rows) - sizes >= 5)
        if fits.any():
            sizes, sums, cuts = sizes[fits], sums[fits], cuts[fits]
            gain = sums**2 / sizes + (own.sum() - sums) ** 2 / (len(rows) - sizes) - own.sum() ** 2 / len(rows)
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = (gain[at], feature, float(cuts[at]))
    _, feature, cut = best
    if feature is None:
        return
    over = values[rows, feature] > cut
    for above, side in ((False, rows[~over]), (True, rows[over])):
        longer = (*path, Condition(FEATURES[feature], above, cut))
        paths.add(longer)
        _grow(values, labels, side, features, depth - 1, longer, paths)


def _lasso(holds: np.ndarray, labels: np.ndarray, penalty: float, steps: int) -> tuple[float, np.ndarray]:
    """Logistic weights under an absolute-value penalty, by accelerated proximal gradient steps."""
    share = labels.mean().clip(1e-3, 1 - 1e-3)
    base, weights = float(np.log(share / (1 - share))), np.zeros(holds.shape[1])
    rate = 4 * len(labels) / (np.linalg.norm(holds, 2) ** 2 + len(labels))
    ahead, ahead_base, momentum = weights, base, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(holds @ ahead + ahead_base))) - labels
        moved = ahead - rate * (holds.T @ error) / len(labels)
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        new_base = ahead_base - rate * float(error.mean())
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        pull = (momentum - 1) / following
        ahead, ahead_base = new + pull * (new - weights), new_base + pull * (new_base - base)
        weights, base, momentum = new, new_base, following
    return base, weights


def fit_rules(values: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 5e-4) -> RuleEnsemble:
    """Grow trees on random halves of the rows and columns, and weigh their paths.

    Without rows of both labels, every text gets the same score.
    """
    if len(labels) == 0 or labels.min() == labels.max():
        return RuleEnsemble(0.0 if len(labels) == 0 else 6.0 * float(labels[0]) - 3.0, ())
    random = np.random.default_rng(5)
    paths: set[tuple[Condition, ...]] = set()
    for _ in range(trees):
        rows = random.choice(len(labels), max(len(labels) // 2, 1), replace=False)
        features = random.choice(len(FEATURES), (len(FEATURES) + 1) // 2, replace=False)
        _grow(values, labels, rows, features, depth, (), paths)
    ordered = sorted(paths, key=repr)
    holds = np.ones((len(labels), len(ordered)), bool)
    for column, conditions in enumerate(ordered):
        for part in conditions:
            holds[:, column] &= (values[:, FEATURES.index(part.feature)] > part.threshold) == part.above
    if not ordered:
        return RuleEnsemble(float(np.log(labels.mean() / (1 - labels.mean()))), ())
    base, weights = _lasso(holds.astype(float), labels.astype(float), penalty, 400)
    chosen = np.flatnonzero(np.abs(weights) > 1e-3)
    return RuleEnsemble(base, tuple((ordered[at], float(weights[at])) for at in chosen))


def held_out() -> Column:
    """The fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = 8000) -> DataFrame:
    """Score how likely each document has the quality label 1.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (rows with NULL or another value than 0 and 1 are ignored).  The
    model learns from about ``sample_rows`` labelled documents, chosen by a
    hash of their ids, none of them held out; texts alone decide a score.
    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    features = keep(text_features(docs))
    marks = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality IN (0, 1)")
    known = sample_by_key(features.where(~held_out()).join(marks, "doc_id"), "doc_id", sample_rows)
    rows = known.select("doc_id", *FEATURES, "quality").toPandas().sort_values(["doc_id", "quality"]).to_numpy(float)[:, 1:]
    model = fit_rules(rows[:, :-1], rows[:, -1])
    scored = features.select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
