"""Spelling variants: words that differ by one letter, grouped under the common form.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  That is so exactly if their common prefix and common suffix
together reach the longer word's length less one.  Both are measured on
matrices of padded code points, for whole blocks of words at once.

The longer word is cut into four parts.  The edit lies in one of them, so near
words agree in all letters before that part and in all after it, and only words
that do are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.storage import store
from barworks.llm.tiles import block_pairs, deal, to_compare, whole_tiles

#: Runs of A-Z, a-z and U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
PARTS = 4
#: Code points compared at a time.
CELLS = 1 << 20


def _counts(shortest: int):
    """How often each word occurs in a batch of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0):
                if text.is_valid:
                    # bytes.lower() changes A-Z only.
                    found.update(LETTERS.findall(text.as_py().encode().lower()))
            long = [(word, count) for word, count in found.items() if len(word) >= shortest]
            words = pa.array([word for word, _ in long], pa.binary()).cast(pa.string())
            yield pa.record_batch([words, pa.array([count for _, count in long], pa.int64())], ["word", "n"])

    return run


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Every word of at least ``shortest`` letters that occurs ``least`` times or more in all texts.

    Returns ``word`` (with A-Z lower-cased) and ``n``.
    """
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_counts(shortest), "word string, n long")
    counted = counted.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least)


def _with_keys(words: DataFrame) -> DataFrame:
    """What a word shares with near ones whose edit lies in each of the parts.

    ``longer`` is the length of the longer word of a pair: the word's own, or one more.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")
    parts = words.select("word", "n", lengths).select("*", F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
    before = F.expr(f"left(word, int(longer * part div {PARTS}))")
    after = F.expr(f"right(word, int(longer - longer * (part + 1) div {PARTS}))")
    return parts.withColumn("key", F.xxhash64("longer", "part", before, after))


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the code points in each row of both."""
    same = np.zeros((len(left), left.shape[1] + 1), bool)
    np.equal(left, right, out=same[:, :-1])
    return same.argmin(axis=1)


def _code_points(words: list[str], width: int) -> np.ndarray:
    """Words as rows of code points, padded with zeros."""
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each tile; a pair is reported for the first part that its edit can lie in."""
    for batch in whole_tiles(batches):
        widths = batch.column("longer").to_numpy()
        for width in np.unique(widths).tolist():
            rows = batch.filter(pa.array(widths == width))
            words = rows.column("word").to_pylist()
            tiles, counts = rows.column("tile").to_numpy(), rows.column("n").to_numpy()
            start_of_part = width * rows.column("part").to_numpy() // PARTS
            full = np.fromiter(map(len, words), np.int64, len(words)) == width
            forward, backward = _code_points(words, width), _code_points([word[::-1] for word in words], width)
            found: tuple[list, list] = ([], [])
            for left, right in block_pairs(tiles, max(1, min(128, int((CELLS / width) ** 0.5)))):
                one, two = np.nonzero(to_compare(rows, left, right) & (full[left, None] | full[None, right]))
                one, two = one + left.start, two + right.start
                suffix = _common(backward[one], backward[two])
                near = (_common(forward[one], forward[two]) + suffix >= width - 1) & (width - suffix > start_of_part[one])
                found[0].extend(one[near].tolist())
                found[1].extend(two[near].tolist())
            one, two = found[0] + found[1], found[1] + found[0]
            columns = [pa.array([words[at] for at in side], pa.string()) for side in (one, two)]
            yield pa.record_batch([*columns, pa.array(counts[np.array(two, np.int64)])], ["word", "near", "near_n"])


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one.

    Every pass doubles the number of steps taken.  A form is more frequent
    than its word, so the steps end.
    """
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = store(
            forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Words of all texts with the more common word each of them is a variant of.

    ``docs`` needs ``text``; other columns are ignored, and NULL and empty texts
    have no words.  Words are runs of letters with A-Z lower-cased, of
    ``shortest`` code points or more, that occur ``least`` times or more.  Returns
    one row for each: ``word``, ``n`` (its occurrences), ``n_near`` (words that
    differ from it by one code point), ``form`` (the most frequent of these, of
    equals the first in code-point order, if it occurs at least ``times`` as
    often; else NULL), ``form_n`` (its occurrences) and ``root`` (the last form
    of the word's form and so on, or the word itself).
    """
    words = store(count_words(docs, shortest, least))
    near = deal(_with_keys(words), "word").mapInArrow(_near, "word string, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left").withColumn("common", F.expr(f"-best.order >= {times} * n"))
    found = store(
        found.select(
            "word",
            F.when(F.col("common"), F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("common"), -F.col("best.order")).alias("form_n"),
        )
    )
    roots = _with_roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
