"""A maximum-entropy language model, trained and applied on whole corpora.

The probability of a word is that of its class in its context times that of the
word in its class.  Classes are the most frequent words, one each, and groups of
words with the same ending.  The class has a log-linear distribution (softmax)
over features of the context: the word before, the classes of the three words
before, and pairs of these, also with a word skipped.  Every feature has weights
of its own, so what is learned grows with the number of distinct words.  Words
in a class have their smoothed frequencies in the training texts.

The features of classes are few, and those of the most frequent words are bounded
in number; their weights travel to all tasks.  They are trained in rounds.  In
each, every task starts from the common weights and makes gradient steps on its
own texts; the weights are then averaged, feature by feature, by how often each
task met the feature.  Every training text is used.

All other words are dealt out by their hash, each with the contexts and the
classes of the words that follow it.  Where a word's followers meet, its weights
are fitted by iterative scaling and applied at once, and the word is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.storage import keep
from barworks.llm.words import Words, _FOLDED_VALUES, mix, slices, split_words

OWN_CLASSES, ENDINGS = 24, 40
CLASSES = OWN_CLASSES + ENDINGS
#: Values of a class in a context, where 0 stands for the start of the text.
STATES = CLASSES + 1
#: Weight rows: three kinds of pairs, the class two words back, a constant, and then
#: the word before: by class, and for frequent words one each.
SKIPPED = 3 * STATES**2
CONSTANT = SKIPPED + STATES
BEFORE = CONSTANT + 1
FREQUENT_WORDS = 1 << 14
#: Groups of other words: at least so many, and one for so many training tokens.
LEAST_GROUPS, GROUP_TOKENS = 512, 1 << 19
#: A task that learns from fewer texts would send almost as many weights for them.
TASK_TOKENS = 1 << 21
#: The weights of a word that is not frequent count as if it had been met so much more often, as expected.
PRIOR_TIMES = 4.0
SLICES = 64
BATCH_TOKENS = 8192
#: Up to here the exponentials of a row's values can be added up as they are.
SAFE_ODDS = 80
#: Smaller probabilities of a class would be rounded to zero.
LEAST_SHARE = np.float32(1e-37)
#: Stands for the end of a text, which counts as a word.
END = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words in order of their hashes, with their counts, and what is known of all words."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    tokens: int
    distinct: int
    class_sizes: np.ndarray


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and ending of each token, an end after each text, and where texts start."""
    texts = len(words.counts)
    bounds = words.bounds + np.arange(texts + 1)
    places = np.arange(len(words.starts)) + np.repeat(np.arange(texts), words.counts)
    hashes = np.full(bounds[-1], END)
    hashes[places] = words.hashes(fold_case=True)
    last = _FOLDED_VALUES[words.data[words.ends - 1]]
    before = np.where(words.ends - words.starts > 1, _FOLDED_VALUES[words.data[np.maximum(words.ends - 2, 0)]], np.uint64(0))
    endings = np.zeros(bounds[-1], np.int64)
    endings[places] = (mix(last * np.uint64(3) + before) % np.uint64(ENDINGS)).astype(np.int64)
    return hashes, endings, bounds


def _classes(hashes: np.ndarray, endings: np.ndarray, own: np.ndarray) -> np.ndarray:
    """``own`` holds the sorted hashes of the words that are classes of their own."""
    if not len(own):
        return OWN_CLASSES + endings
    at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
    return np.where(own[at] == hashes, at, OWN_CLASSES + endings)


def _places(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each word stands in the sorted ``words``, or -1."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def _features(places: np.ndarray, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The rows of the weight table that describe the context of each token."""
    place = np.arange(len(places)) - np.repeat(bounds[:-1], np.diff(bounds))

    def back(values: np.ndarray, steps: int) -> np.ndarray:
        moved = np.zeros(len(values), np.int64)
        moved[steps:] = values[:-steps] + 1
        moved[place < steps] = 0
        return moved

    return _feature_rows(*(back(classes, steps) for steps in (1, 2, 3)), back(places, 1))


def _feature_rows(one: np.ndarray, two: np.ndarray, three: np.ndarray, word: np.ndarray) -> np.ndarray:
    parts = [
        one * STATES + two,
        one * STATES + three + STATES**2,
        two * STATES + three + 2 * STATES**2,
        two + SKIPPED,
        np.full(len(one), CONSTANT),
        BEFORE + np.where(word > 0, STATES - 1 + word, one),
    ]
    return np.stack(parts).astype(np.uint16)


def _shares(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The probability of each class for some tokens."""
    odds = weights.take(features[0], axis=0)
    for row in features[1:]:
        odds += weights.take(row, axis=0)
    if max(odds.max(initial=0), -odds.min(initial=0)) > SAFE_ODDS:
        odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= (odds @ np.ones(CLASSES, np.float32))[:, None]
    return odds


def _sums(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each group of neighbouring rows.

    Large groups are summed one by one, small ones all at once, a row of each at
    a time; ``np.add.reduceat`` takes several times as long on wide rows.
    """
    sums = values.take(starts, axis=0)
    order = np.argsort(-counts, kind="stable")
    large = np.count_nonzero(counts > 8)
    for group in order[:large].tolist():
        first, count = starts[group], counts[group]
        sums[group] = np.ones(count, values.dtype) @ values[first : first + count]
    left, step = order[large:], 1
    while len(left := left[: np.count_nonzero(counts[left] > step)]):
        sums[left] += values.take(starts[left] + step, axis=0)
        step += 1
    return sums


def _train(known: Vocabulary, weights: np.ndarray, rate: float):
    """Make gradient steps on the texts of a task, and return its weights in slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local, scale, met = weights.copy(), np.full(len(weights), 1.0, np.float32), np.zeros(len(weights), np.float32)
        for batch in batches:
            for _, _, data, edges in slices(batch.column(0)):
                hashes, endings, bounds = _tokens(split_words(data, edges))
                classes = _classes(hashes, endings, known.own)
                features = _features(_places(hashes, known.words), classes, bounds)
                for first in range(0, len(classes), BATCH_TOKENS):
                    rows, target = features[:, first : first + BATCH_TOKENS], classes[first : first + BATCH_TOKENS]
                    error = _shares(local, rows)
                    error[np.arange(len(target)), target] -= 1
                    for row in rows:
                        order = np.argsort(row, kind="stable")  # a radix sort, as rows have 16 bits
                        sorted_rows = row[order]
                        starts = np.flatnonzero(np.append(True, sorted_rows[1:] != sorted_rows[:-1]))
                        touched = sorted_rows[starts]
                        counts = np.diff(np.append(starts, len(row)))
                        slope = _sums(error.take(order, axis=0), starts, counts)
                        scale[touched] += (slope**2).sum(axis=1)
                        local[touched] -= rate * slope / np.sqrt(scale[touched])[:, None]
                        met[touched] += counts
        if met.any():
            sums = (local * met[:, None]).reshape(SLICES, -1)
            task = TaskContext.get().partitionId()
            columns = [pa.array(range(SLICES), pa.int32()), pa.array([task % 64] * SLICES, pa.int32())]
            columns += [pa.array([row.tobytes() for row in part], pa.binary()) for part in (sums, met.reshape(SLICES, -1))]
            yield pa.record_batch(columns, ["slice", "part", "sums", "met"])

    return run


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    total = {name: sum(np.frombuffer(value, np.float32).astype(float) for value in rows[name]) for name in ("sums", "met")}
    return pd.DataFrame({"slice": rows["slice"][:1], "sums": [total["sums"].astype(np.float32).tobytes()], "met": [total["met"].astype(np.float32).tobytes()]})


def train_weights(docs: DataFrame, known: Vocabulary, rounds: int = 2, rate: float = 0.3) -> np.ndarray:
    """Weights for the features of classes and frequent words; each round learns from its own share of ``docs``."""
    rows = BEFORE + STATES + len(known.words)
    weights = np.zeros((-(-rows // SLICES) * SLICES, CLASSES), np.float32)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, known.tokens // TASK_TOKENS)
    for turn in range(rounds):
        share = docs.where(F.expr(f"pmod(xxhash64(doc_id), {rounds}) = {turn}")).select("text").coalesce(tasks)
        moved = share.mapInArrow(_train(known, weights, rate), "slice int, part int, sums binary, met binary")
        schema = "slice int, sums binary, met binary"
        total = moved.groupBy("slice", "part").applyInPandas(_add_up, schema).groupBy("slice").applyInPandas(_add_up, schema)
        new = weights.reshape(SLICES, -1, CLASSES).copy()
        for number, sums, met in total.collect():
            often = np.frombuffer(met, np.float32)
            seen = often > 0
            new[number][seen] = np.frombuffer(sums, np.float32).reshape(-1, CLASSES)[seen] / often[seen, None]
        weights = new.reshape(-1, CLASSES)
    return weights


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = []
        for _, _, data, edges in slices(batch.column(0)):
            hashes, endings, _ = _tokens(split_words(data, edges))
            words, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            seen.append((words, endings[first], counts))
        if seen:
            words, endings, counts = map(np.concatenate, zip(*seen))
            distinct, first, place = np.unique(words, return_index=True, return_inverse=True)
            columns = [distinct.view(np.int64), endings[first].astype(np.int32), np.bincount(place, counts).astype(np.int64)]
            yield pa.record_batch([pa.array(column) for column in columns], ["word", "ending", "count"])


def _vocabulary(counts: DataFrame, most: int) -> Vocabulary:
    # The words above a frequency that no more than ``most`` words reach, found on a logarithmic scale, and the end of texts.
    level = F.floor(F.log2("count") * 8)
    lowest, total = 1 << 20, 0
    for step, number in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += number
        if total > most:
            break
        lowest = step
    frequent = counts.where((level >= lowest) | (F.col("word") == int(END.view(np.int64)))).toPandas().sort_values(["count", "word"], ascending=[False, True])
    totals = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    words, times = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["count"].to_numpy(np.int64)
    own = np.sort(words[:OWN_CLASSES])
    sizes = np.ones(CLASSES)
    for ending, tokens, distinct in totals:
        sizes[OWN_CLASSES + ending] += tokens + distinct
    for word, ending, count in zip(words[:OWN_CLASSES], frequent["ending"], times):
        sizes[OWN_CLASSES + ending] -= count + 1
        sizes[np.searchsorted(own, word)] += count
    order = np.argsort(words)
    return Vocabulary(words[order], times[order], own, sum(row[1] for row in totals), sum(row[2] for row in totals), sizes)


_FOLLOWER = np.dtype([("word", "<u8"), ("doc_id", "<i8"), ("code", "<u4")])
_TOTALS = "doc_id long, n_tokens long, n_known long, class_score double, count_score double"


def _score(known: Vocabulary, weights: np.ndarray, groups: int):
    """For each text what is known at once, and the followers of its other words, dealt into groups by word."""
    class_logs = np.log10(known.class_sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, trained = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for row, end, data, edges in slices(batch.column(1)):
                hashes, endings, bounds = _tokens(split_words(data, edges))
                classes, places = _classes(hashes, endings, known.own), _places(hashes, known.words)
                features = _features(places, classes, bounds)
                waits = np.append(False, places[:-1] < 0)
                waits[bounds[:-1]] = False
                logs, at_once = -class_logs[classes], np.flatnonzero(~waits)
                for first in range(0, len(at_once), BATCH_TOKENS):
                    at = at_once[first : first + BATCH_TOKENS]
                    shares = _shares(weights, features[:, at])[np.arange(len(at)), classes[at]]
                    logs[at] += np.log10(np.maximum(shares, LEAST_SHARE))
                counts = np.where(places >= 0, np.append(known.counts, 0)[places], 0)
                own = ids[row:end]
                per_text = [np.add.reduceat(values, bounds[:-1]) for values in ((places >= 0).astype(np.int64), logs, np.log10(counts + 1.0))]
                keys = (mix(own.view(np.uint64)) % np.uint64(groups)).astype(np.int32)
                columns = [pa.array(column) for column in (keys, own, np.diff(bounds), *per_text)]
                yield pa.record_batch([*columns, pa.nulls(len(own), pa.binary())], _SCORED)

                later = np.flatnonzero(waits)
                texts = np.searchsorted(bounds, later, side="right") - 1
                found = np.empty(len(later), _FOLLOWER)
                found["word"], found["doc_id"] = hashes[later - 1], own[texts]
                context = features[0, later].astype(np.uint32) * STATES + features[2, later] % STATES**2 % STATES
                found["code"] = (context * CLASSES + classes[later]) * 2 + trained[row:end][texts]
                keys = (found["word"] % np.uint64(groups)).astype(np.int32)
                order = np.argsort(keys, kind="stable")
                keys, starts = np.unique(keys[order], return_index=True)
                offsets = (np.append(starts, len(later)) * _FOLLOWER.itemsize).astype(np.int32)
                content = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(found[order].tobytes())])
                empty = [pa.nulls(len(keys), kind) for kind in (pa.int64(),) * 3 + (pa.float64(),) * 2]
                yield pa.record_batch([pa.array(keys), *empty, content], _SCORED)

    return run


_SCORED = ["group", "doc_id", "n_tokens", "n_known", "class_score", "count_score", "followers"]


def _scaled(shares: np.ndarray, classes: np.ndarray, words: np.ndarray, times: np.ndarray) -> np.ndarray:
    """A factor for each class after each word, from the expected and the observed classes of its followers.

    ``words`` is sorted, and word ``n`` occurs ``times[n]`` times in it.
    """
    factors = np.ones((len(times), CLASSES), np.float32)
    met = np.flatnonzero(times)
    if len(met):
        expected = np.maximum(_sums(shares, (np.cumsum(times) - times)[met], times[met]), 1e-30)
        observed = np.bincount(words * CLASSES + classes, minlength=factors.size).reshape(factors.shape)[met]
        often = times[met, None]
        factors[met] = (observed / expected * often + PRIOR_TIMES) / (often + PRIOR_TIMES)
    return factors


def _score_followers(weights: np.ndarray):
    """Learn what follows each word of a group, and add the scores that waited for it."""

    def run(table: pa.Table) -> pa.Table:
        done = table.filter(table["followers"].is_null()).select(_SCORED[1:-1])
        found = np.frombuffer(b"".join(table["followers"].drop_null().to_pylist()), _FOLLOWER)
        if not len(found):
            return done
        found = found[np.argsort(found["word"], kind="stable")]
        distinct, words = np.unique(found["word"], return_inverse=True)
        code = found["code"].astype(np.int64)
        trained, classes, context = code % 2 == 1, code // 2 % CLASSES, code // 2 // CLASSES
        one, two, three = context // STATES**2, context // STATES % STATES, context % STATES
        features = _feature_rows(one, two, three, np.zeros(len(code), np.int64))
        shares = np.concatenate([_shares(weights, features[:, first : first + BATCH_TOKENS]) for first in range(0, len(code), BATCH_TOKENS)])
        times = np.bincount(words[trained], minlength=len(distinct))
        factors = _scaled(shares[trained], classes[trained], words[trained], times)
        for first in range(0, len(code), BATCH_TOKENS):
            shares[first : first + BATCH_TOKENS] *= factors[words[first : first + BATCH_TOKENS]]
        logs = np.log10(np.maximum(shares[np.arange(len(code)), classes], LEAST_SHARE)) - np.log10(shares.sum(axis=1))
        ids, texts = np.unique(found["doc_id"], return_inverse=True)
        known = times[words]
        totals = [np.bincount(texts, values, len(ids)) for values in (known > 0, logs, np.log10(known + 1.0))]
        columns = [ids, np.zeros(len(ids), np.int64), totals[0].astype(np.int64), *totals[1:]]
        return pa.concat_tables([done, pa.Table.from_arrays([pa.array(column) for column in columns], schema=done.schema)])

    return run


def score_texts(docs: DataFrame, held_out: Column, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Train a language model on the texts that are not held out, and score all texts.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored, and NULL counts as empty text, which still has its end.  Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (the log10 probability by
    word frequencies alone) and ``score`` (that of the model).  The weights of
    ``frequent`` words, at most 2**15, are sent to all tasks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out.alias("held_out"))
    docs = docs.where("doc_id IS NOT NULL")
    training = docs.where("NOT held_out")
    counts = training.select("text").mapInArrow(_count_words, "word long, ending int, count long")
    counts = keep(counts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count")))
    known = _vocabulary(counts, frequent)
    weights = train_weights(training, known)

    groups = max(LEAST_GROUPS, known.tokens // GROUP_TOKENS)
    rows = docs.select("doc_id", "text", F.coalesce(~F.col("held_out"), F.lit(False)).alias("trained"))
    rows = rows.mapInArrow(_score(known, weights, groups), f"group int, {_TOTALS}, followers binary")
    rows = rows.groupBy("group").applyInArrow(_score_followers(weights), _TOTALS)
    size = float(np.log10(known.tokens + known.distinct + 1))
    totals = rows.groupBy("doc_id").agg(*(F.sum(name).alias(name) for name in _SCORED[2:-1]))
    return totals.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("count_score") - F.col("n_tokens") * size).alias("base_score"),
        (F.col("count_score") + F.col("class_score")).alias("score"),
    )
