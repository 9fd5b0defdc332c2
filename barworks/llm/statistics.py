"""Counts that describe the form of a text: its characters, lines and repeats.

Every function takes the words of some documents and returns one whole number
per document.
"""

from __future__ import annotations

import numpy as np

from barworks.llm.words import BLANK, Words, mix, span_hashes, windows


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SYMBOL = _bytes_in("#*$%&|<>")
UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTER = UPPER | _bytes_in("abcdefghijklmnopqrstuvwxyz")
DIGIT = _bytes_in("0123456789")
STOP = _bytes_in(".,;:?")
EXCLAMATION = _bytes_in("!")
CHARACTER = np.ones(256, bool)
CHARACTER[0x80:0xC0] = False


def _per_document(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many marks lie in each document."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[edges])


def count_bytes(words: Words, table: np.ndarray) -> np.ndarray:
    return _per_document(table[words.data], words.edges)


def word_count(words: Words) -> np.ndarray:
    return words.counts


def word_characters(words: Words) -> np.ndarray:
    return count_bytes(words, CHARACTER & ~BLANK)


def symbols(words: Words) -> np.ndarray:
    return count_bytes(words, SYMBOL)


def upper_letters(words: Words) -> np.ndarray:
    return count_bytes(words, UPPER)


def letters(words: Words) -> np.ndarray:
    return count_bytes(words, LETTER)


def digits(words: Words) -> np.ndarray:
    return count_bytes(words, DIGIT)


def stops(words: Words) -> np.ndarray:
    return count_bytes(words, STOP)


def exclamations(words: Words) -> np.ndarray:
    return count_bytes(words, EXCLAMATION)


def _seen_before(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values equal an earlier one of their document, and which have any equal."""
    keys = values ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def _rows(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, at, side="right") - 1


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end byte of every line that holds a word."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.unique(np.concatenate([words.edges[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    stops_at = np.append(breaks, len(words.data))[np.searchsorted(breaks, starts)]
    stops_at = np.minimum(stops_at, words.edges[np.searchsorted(words.edges, starts, side="right")])
    first = np.searchsorted(words.starts, starts)
    full = np.searchsorted(words.starts, stops_at) > first
    return _rows(words, first[full]), starts[full], stops_at[full]


def full_lines(words: Words) -> np.ndarray:
    """Lines with a word in them."""
    return np.bincount(_lines(words)[0], minlength=len(words.counts))


def repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word in them that equal an earlier line of their text."""
    rows, starts, ends = _lines(words)
    later, _ = _seen_before(span_hashes(words.data, starts, ends), rows)
    return np.bincount(rows[later], minlength=len(words.counts))


def repeated_words(words: Words, width: int = 8) -> np.ndarray:
    """Words that lie in a run of ``width`` words found twice or more in their text."""
    found, at = windows(words.hashes(), words.bounds, width)
    _, shared = _seen_before(found, _rows(words, at))
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, at[shared], 1)
    np.add.at(change, at[shared] + width, -1)
    return _per_document(np.cumsum(change[:-1]) > 0, words.bounds)


def following_repeats(words: Words) -> np.ndarray:
    """Words that equal the word before them."""
    hashes = words.hashes()
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.bounds[:-1][words.counts > 0]] = False
    return _per_document(same, words.bounds)


def distinct_words(words: Words) -> np.ndarray:
    later, _ = _seen_before(words.hashes(True), _rows(words, np.arange(len(words.starts))))
    return _per_document(~later, words.bounds)
