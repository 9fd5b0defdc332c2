"""Word shingles of documents: exact sets and MinHash signatures."""

from __future__ import annotations

import numpy as np

from barworks.llm.words import Words, _random_words, mix, windows


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each document, sorted within it.

    Words are compared with A-Z lower-cased.  A document of fewer than
    ``width`` words has one shingle, its whole sequence; one without words has
    none.  Returns the hashes and the first of each document (and the end).
    """
    hashes = words.hashes(fold_case=True)
    found, at = windows(hashes, words.bounds, width)
    bounds = np.searchsorted(at, words.bounds)
    counts = words.counts
    pieces, sizes = [], np.zeros(len(counts), np.int64)
    for row in np.flatnonzero(counts):
        if counts[row] < width:
            own = hashes[words.bounds[row] : words.bounds[row + 1]]
            piece = mix(np.array([(own * _random_words(1000 + len(own), len(own))).sum(dtype=np.uint64)], np.uint64))
        else:
            piece = np.sort(found[bounds[row] : bounds[row + 1]])
            fresh = piece[1:] != piece[:-1]
            if not fresh.all():
                piece = np.concatenate([piece[:1], piece[1:][fresh]])
        pieces.append(piece)
        sizes[row] = len(piece)
    edges = np.concatenate([[0], np.cumsum(sizes)])
    return (np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)), edges


def signatures(shingles: np.ndarray, edges: np.ndarray, length: int) -> np.ndarray:
    """``length`` 16-bit MinHash values for each document that has shingles."""
    full = np.flatnonzero(np.diff(edges))
    out = np.zeros((len(full), length), np.uint16)
    if len(full):
        factors, shifts = _random_words(77, length), _random_words(78, length)
        for column in range(length):
            ranks = shingles * factors[column]
            ranks += shifts[column]
            ranks >>= np.uint64(8)
            least = np.minimum.reduceat(ranks, edges[full])
            out[:, column] = (mix(least) >> np.uint64(48)).astype(np.uint16)
    return out
