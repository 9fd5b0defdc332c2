"""Encoding texts into the tokens of a byte-level BPE vocabulary, and back.

The vocabulary comes from a ``tokenizers`` JSON file; vocabularies that
lower-case the text and mark the ends of words work as well.  A text is first cut into
words, numbers, signs and blanks; each distinct piece is merged once and then
looked up.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.merges import PairMerger

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

LOOSE_SPACE = regex.compile(r" (?:\s|$)")


class PieceCache:
    """Remembers the encoded form of recent pieces of text, ``2 * limit`` at most.

    When the newer half is full, it replaces the older one, so pieces in use
    stay and the rest is encoded again when needed.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 500_000) -> None:
        self._encode, self._limit = encode, limit
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def encode_all(self, texts: list[list[str]]) -> list[bytes]:
        """The encoded pieces of each text, joined."""
        if len(self._recent) > self._limit:
            self._older, self._recent = self._recent, {}
        recent, older = self._recent, self._older
        missing = set().union(*texts).difference(recent)
        known = [piece for piece in missing if piece in older]
        recent.update((piece, older[piece]) for piece in known)
        missing.difference_update(known)
        new = list(missing)
        recent.update(zip(new, self._encode(new)))
        return [b"".join(map(recent.__getitem__, pieces)) for pieces in texts]


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {byte: chr(byte if byte in plain else next(others)) for byte in range(256)}


class ByteEncoder:
    """Encodes like the ``tokenizers`` library does, without added special tokens."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        vocabulary = parts["model"]["vocab"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in parts["model"]["merges"]]
        symbols = byte_symbols()
        ending = parts["model"].get("end_of_word_suffix") or ""
        self._inner = np.array([vocabulary[symbols[byte]] for byte in range(256)], np.int64)
        self._last = np.array([vocabulary[symbols[byte] + ending] for byte in range(256)], np.int64)
        normalizer = parts.get("normalizer") or {}
        self._forms = {step["type"] for step in normalizer.get("normalizers", [normalizer]) if step}
        splits = [step["pattern"]["Regex"] for step in parts["pre_tokenizer"].get("pretokenizers", []) if "pattern" in step]
        self._pieces = regex.compile(splits[0]) if splits else PIECES
        self._drops_blanks = not self._pieces.findall(" \t\n")
        columns = ([vocabulary[pair[side]] for pair in merges] for side in (0, 1))
        self._merger = PairMerger(*(np.array(column, np.int64) for column in columns), np.array([vocabulary["".join(pair)] for pair in merges]))
        self._special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        names = sorted(self._special, key=len, reverse=True)
        self._find_special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        to_byte = {symbol: byte for byte, symbol in symbols.items()}
        size = 1 + max([*vocabulary.values(), *self._special.values()])
        self._content = [b""] * size
        for token, number in vocabulary.items():
            whole = token.removesuffix(ending) if ending else token
            self._content[number] = bytes(to_byte[symbol] for symbol in whole) + (b" " if whole != token else b"")
        for token, number in self._special.items():
            self._content[number] = token.encode()
        self._cache = PieceCache(self._encode_keys)

    def _encode_keys(self, keys: list[str]) -> list[bytes]:
        """Token ids for what ``_split`` returns."""
        pieces = [self._pieces.findall(key[:-1] if key.endswith(" ") else " " + key) for key in keys]
        contents = [piece.encode() for own in pieces for piece in own]
        edges = np.concatenate([[0], np.cumsum([len(content) for content in contents])]).astype(np.int64)
        content = np.frombuffer(b"".join(contents), np.uint8)
        symbols = self._inner[content]
        symbols[edges[1:] - 1] = self._last[content[edges[1:] - 1]]
        symbols, edges = self._merger.merge(symbols, edges)
        of_keys = edges[np.concatenate([[0], np.cumsum([len(own) for own in pieces])]).astype(np.int64)]
        ids, places = symbols.astype(np.int32).tobytes(), (of_keys * 4).tolist()
        return [ids[first:end] for first, end in zip(places, places[1:])]

    def _split(self, text: str) -> list[str]:
        """Cut a text into parts that are encoded independently.

        A space always begins a new piece if a character other than a blank
        follows.  A part stands for itself with a space before it; one that ends
        with a space stands for what comes before that space.
        """
        if "NFC" in self._forms and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if "Lowercase" in self._forms:
            # Letter by letter: without the special form of sigma at the end of a word.
            text = text.replace("\u03a3", "\u03c3").lower()
        if self._drops_blanks:
            return text.split(" ")
        if LOOSE_SPACE.search(text):
            return [piece + " " for piece in self._pieces.findall(text)]
        parts = text.split(" ")
        parts[0] += " "
        return parts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        plain, places = [], []
        for text in texts:
            parts = self._find_special.split(text) if self._find_special else [text]
            places.append((len(plain), parts))
            plain.extend(map(self._split, parts[::2]))
        encoded = self._cache.encode_all(plain)
        out = []
        for first, parts in places:
            joined = encoded[first]
            for step, name in enumerate(parts[1::2], 1):
                joined += np.int32(self._special[name]).tobytes() + encoded[first + step]
            out.append(np.frombuffer(joined, np.int32))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self._content.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> ByteEncoder:
    return ByteEncoder(definition)


def text_groups(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of about ``size`` characters, with the row of the first; NULL counts as empty."""
    first, group, length = 0, [], 0
    for row, text in enumerate(column):
        group.append(text.as_py() or "")
        length += len(group[-1])
        if length >= size:
            yield first, group
            first, group, length = row + 1, [], 0
    if group:
        yield first, group


def _arrays(ids: list[np.ndarray]) -> pa.Array:
    edges = np.concatenate([[0], np.cumsum([len(part) for part in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and the token ids of each text (``ids``, an array of int)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in batches:
            for row, texts in text_groups(batch.column(1)):
                yield pa.record_batch([batch.column(0)[row : row + len(texts)], _arrays(encoder.encode(texts))], ["doc_id", "ids"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``doc_id`` and the text that each row's ``ids`` stand for; NULL gives NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for batch in batches:
            texts = [None if ids.as_py() is None else encoder.decode(np.array(ids.as_py(), np.int32)) for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trips(docs: DataFrame, definition: str) -> DataFrame:
    """Encode and decode every text in one pass, and describe both results.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and NULL
    counts as empty text.  Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of
    the decimal ids joined by commas) and ``decoded_sha256`` (of the decoded
    text in UTF-8), by which whole encodings can be compared without storing
    them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        decimal = [str(number) for number in range(len(encoder._content))]
        for batch in batches:
            for row, texts in text_groups(batch.column(1)):
                encoded = encoder.encode(texts)
                columns = [
                    pa.array([len(ids) for ids in encoded], pa.int64()),
                    pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, ids.tolist())).encode()).hexdigest() for ids in encoded]),
                    pa.array([hashlib.sha256(encoder.decode(ids).encode()).hexdigest() for ids in encoded]),
                ]
                yield pa.record_batch([batch.column(0)[row : row + len(texts)], *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
