"""Words of whole documents as NumPy arrays, computed on Arrow text buffers.

A word is a maximal run of bytes other than the six ASCII blanks (space, tab,
line feed, vertical tab, form feed, carriage return).  Nothing here creates a
Python object per word: a batch of texts is cut into slices of a few megabytes
and each slice is worked on as a whole, so a task's memory depends on the
longest single document and not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_GENERATOR = 0x2545F4914F6CDD1B
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def _random_words(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_VALUES = _random_words(11, 256)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all."""
    out = values ^ (values >> _HALF)
    out *= _MIX
    out ^= out >> _HALF
    out *= _MIX
    out ^= out >> _HALF
    return out


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, up to ``size``."""
    if "up" not in _powers or len(_powers["up"]) < size:
        length = max(size, SLICE_BYTES + (SLICE_BYTES >> 1))
        for name, base in (("up", _GENERATOR), ("down", pow(_GENERATOR, -1, 1 << 64))):
            factors = np.full(length, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """The words of some consecutive documents.

    ``data`` holds the documents' bytes end to end, ``edges`` the byte where
    each document starts (and the end), ``starts`` and ``ends`` the bytes of
    each word, and ``bounds`` the first word of each document (and the end).
    """

    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` treats A-Z as a-z."""
        return span_hashes(self.data, self.starts, self.ends, fold_case)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
    terms *= up[: len(data)]
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(data: np.ndarray, edges: np.ndarray) -> Words:
    """Find the words of documents that lie end to end in ``data``."""
    inside = ~BLANK[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        opening = edges[:-1][edges[:-1] < len(data)]
        first[opening] = inside[opening]
        closing = edges[1:][edges[1:] > 0] - 1
        last[closing] = inside[closing]
    starts = np.flatnonzero(first)
    return Words(data, edges, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, edges))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the byte where each text starts.

    NULL counts as empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[edges[0] : edges[-1]], edges - edges[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents of about ``size`` bytes.

    Yields first row, end row, the bytes and the edges of each run.
    """
    data, edges = text_buffers(column)
    row, rows = 0, len(edges) - 1
    while row < rows:
        end = int(np.searchsorted(edges, edges[row] + size, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end, data[edges[row] : edges[end]], edges[row : end + 1] - edges[row]
        row = end


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` words, also across documents."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    factors = _random_words(width, width)
    total = hashes[:count] * factors[0]
    for step in range(1, width):
        total += hashes[step : step + count] * factors[step]
    return mix(total)


def whole_runs(bounds: np.ndarray, width: int) -> np.ndarray:
    """The words at which a run of ``width`` words starts that lies within one document."""
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    return np.flatnonzero(room >= width)


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words that lies within one document.

    Returns the hashes and the word at which each run starts.
    """
    at = whole_runs(bounds, width)
    return run_hashes(hashes, width)[at], at
