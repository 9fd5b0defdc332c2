"""Finding credentials in texts with a trigram index.

For each rule, the runs of three characters that any match must contain are
derived from its regular expression, as a Boolean query.  A batch of documents
gets an inverted index of those trigrams; intersecting and uniting the postings
leaves the few documents in which a rule can match at all.  Only these are
searched with the expression itself.  A rule without mandatory trigrams is
searched for in every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from re import _constants as code
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.words import slices


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", ASSIGNED, 6, 2, True),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]+", 24),
)
_KEY_LABEL = r"(?:[A-Z]+ ){0,3}PRIVATE KEY-----"
#: What stands between the lines of a key: blanks, also as escapes, and marks of quoted text.
_BREAK = r"""(?:\\[nr]|[\s"'>|#,])"""
_LINE, _LAST_LINE = r"[A-Za-z0-9+/]{16,}+={0,2}", r"[A-Za-z0-9+/]++={0,2}"
#: A key goes up to its END line.  Without one it goes as far as its lines do; the
#: last line may be short and look like a word, so a word right after them goes too.
PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:(?!-----BEGIN )[\s\S])*?-----END {_KEY_LABEL}"
    rf"|(?:{_BREAK}*+[A-Z][A-Za-z0-9-]*+: [^\s\\]++)*+{_BREAK}*+{_LINE}(?:{_BREAK}++{_LINE})*(?:(?!\s*\n\s*\n){_BREAK}++{_LAST_LINE})?"
    rf"|{_BREAK}*+{_LAST_LINE}\s*\Z|)"
)
#: Keys and tokens that carry a mark of their issuer.
MARKED_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]+", 40),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 15),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

#: A query is a list of conditions that must all hold; each is a list of
#: alternatives, and each of those a set of trigrams that must all occur.
Query = list[list[frozenset[str]]]
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` must contain."""
    query: Query = []

    def close(strings: set[str]) -> None:
        alternatives = [frozenset(text[at : at + 3].lower() for at in range(len(text) - 2)) for text in strings]
        if alternatives and all(alternatives):
            query.append(sorted(set(alternatives), key=sorted))

    def extend(items, strings: set[str], outer: bool) -> set[str] | None:
        """Every string with every way to read ``items`` added, or None if there are too many."""
        for operation, value in items:
            options: set[str] | None = None
            if operation is code.LITERAL:
                options = {chr(value)}
            elif operation is code.IN and all(kind is code.LITERAL for kind, _ in value):
                options = {chr(character) for _, character in value}
            elif operation is code.SUBPATTERN:
                options = extend(value[3], {""}, False)
            elif operation is code.BRANCH:
                ways = [extend(way, {""}, False) for way in value[1]]
                options = None if None in ways else set().union(*ways)
            elif operation in (code.MAX_REPEAT, code.MIN_REPEAT) and value[1] <= 2:
                once = extend(value[2], {""}, False)
                options = None if once is None else {"".join(part * times) for part in once for times in range(value[0], value[1] + 1)}
            longer = None if options is None else {text + option for text in strings for option in options}
            if longer is not None and len(longer) <= _MOST_STRINGS:
                strings = longer
            elif not outer:
                return None
            else:
                close(strings)
                strings = {""} if options is None or len(options) > _MOST_STRINGS else options
        return strings

    close(extend(parser.parse(pattern), {""}, True) or set())
    return query


class TrigramIndex:
    """Postings of selected trigrams over some consecutive documents."""

    def __init__(self, wanted: np.ndarray, data: np.ndarray, edges: np.ndarray) -> None:
        folded = _FOLD[data].astype(np.int32)
        codes = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:] if len(data) > 2 else np.zeros(0, np.int32)
        places = np.flatnonzero(wanted[codes])
        rows = np.searchsorted(edges, places, side="right") - 1
        inside = places + 3 <= edges[rows + 1]
        pairs = np.unique((codes[places[inside]].astype(np.int64) << 32) | rows[inside])
        self._codes, self._rows = pairs >> 32, pairs & 0xFFFFFFFF

    def postings(self, trigram: str) -> np.ndarray:
        number = _code(trigram)
        return self._rows[np.searchsorted(self._codes, number) : np.searchsorted(self._codes, number + 1)]

    def candidates(self, query: Query, rows: int) -> np.ndarray:
        left = np.arange(rows)
        for alternatives in query:
            found = np.zeros(0, np.int64)
            for trigrams in alternatives:
                one = left
                for trigram in sorted(trigrams):
                    one = np.intersect1d(one, self.postings(trigram), assume_unique=True)
                found = np.union1d(found, one)
            left = found
        return left


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode("latin-1"), "big")


@lru_cache(maxsize=4)
def _prepared(rules: tuple[SecretRule, ...]) -> tuple[list[re.Pattern], list[Query], np.ndarray]:
    patterns = [re.compile(rule.pattern, (re.IGNORECASE if rule.any_case else 0) | re.ASCII) for rule in rules]
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = np.zeros(1 << 24, bool)
    wanted[[_code(trigram) for query in queries for ways in query for way in ways for trigram in way]] = True
    return patterns, queries, wanted


def _found(texts: pa.Array, rules: tuple[SecretRule, ...]) -> Iterator[tuple[int, list[list[tuple[int, int, int]]]]]:
    """For runs of texts, the first row and each text's matches as start, number of the rule and end, in order."""
    patterns, queries, wanted = _prepared(rules)
    for row, end, data, edges in slices(texts):
        index = TrigramIndex(wanted, data, edges)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(end - row)]
        for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
            for at in index.candidates(query, end - row).tolist():
                for match in pattern.finditer(texts[row + at].as_py() or ""):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[at].append((match.start(), order, match.end()))
        yield row, [sorted(own) for own in found]


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MARKED_RULES) -> DataFrame:
    """Find the spans of secrets in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and NULL
    counts as empty text.  Returns ``doc_id`` and ``spans``, an array of
    ``kind``, ``start`` and ``end`` in characters (the end is exclusive), by
    start and then by the order of ``rules``.  Matches of one rule don't
    overlap; those of different rules may.
    """
    rules = tuple(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in _found(batch.column(1), rules):
                spans = [[{"kind": rules[order].kind, "start": start, "end": stop} for start, order, stop in own] for own in found]
                yield pa.record_batch([batch.column(0)[row : row + len(found)], pa.array(spans, _SPANS)], ["doc_id", "spans"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def secret_places(texts: pa.Array, rules: Sequence[SecretRule] = BASE_RULES + MARKED_RULES) -> Iterator[list[tuple[int, int]]]:
    """For each text where its secrets start and end, in characters."""
    for _, found in _found(texts, tuple(rules)):
        for own in found:
            yield [(start, stop) for start, _, stop in own]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def joined_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))


def span_digests(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Counts of the spans of each of ``kinds``, a digest of those, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(joined_spans(listed), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MARKED_RULES, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; all columns stay as they are otherwise.

    Secrets that overlap are replaced together, so that no rule hides the start
    of a longer secret from another.
    """
    rules = tuple(rules)
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = batch.column(place)
            changed = {row + at: _masked(texts[row + at].as_py(), own, mask) for row, found in _found(texts, rules) for at, own in enumerate(found) if own}
            if changed:
                column = pa.array([changed.get(at, text) for at, text in enumerate(texts.to_pylist())], texts.type)
                batch = batch.set_column(place, batch.schema.field(place), column)
            yield batch

    return docs.mapInArrow(run, schema)


def _masked(text: str, found: list[tuple[int, int, int]], mask: str) -> str:
    parts, end = [], 0
    for start, _, stop in found:
        if start >= end:
            parts += [text[end:start], mask]
        end = max(end, stop)
    return "".join(parts) + text[end:]
