"""Spelling variants, SimHash groups and the manifest against plain versions of the same rules.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barworks.llm import simhash, spelling, tiles
from barworks.llm.manifest import verify_documents
from barworks.llm.simhash import key_masks, similar_fingerprints
from barworks.llm.spelling import spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PROSE = [f"word{(5 * at * at + at) % 613}" for at in range(900)]
TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "ONE  two",
    " ".join(PROSE),
    " ".join(PROSE),
    " ".join([*PROSE[:899], "last"]),
    " ".join(PROSE[:450]),
    "É  née Zürich×zürich ZÜRICH übergröße Übergröße",
    "again and again and again and again",
    "z" * 300_000,
    " ".join(PROSE * 90),
]
COLUMNS = "doc_id long, text string, tile int, node string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(at, text, 1, "n", "r") for at, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (3, TEXTS[3], 1, "n", "r"), (None, "one", 1, "n", "r")], COLUMNS)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    counts = Counter(shingles)
    ones = [sum(count for shingle, count in counts.items() if xxhash.xxh64_intdigest(shingle, 42) >> bit & 1) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles))


def groups_of(prints: list[int], distance: int = 3) -> list[int]:
    labels = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for one, left in enumerate(prints):
            for two, right in enumerate(prints):
                if (left ^ right).bit_count() <= distance and labels[one] > labels[two]:
                    labels[one] = labels[two]
                    changed = True
    return labels


def test_fingerprints_match_a_plain_version(docs, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 1000)
    prints = [plain_fingerprint(text) for text in TEXTS]
    labels = groups_of(prints)
    want = Counter((at, f"{own:016x}", labels[at]) for at, own in enumerate(prints))
    want[(3, f"{prints[3]:016x}", labels[3])] += 1
    assert Counter(map(tuple, similar_fingerprints(docs).collect())) == want
    assert similar_fingerprints(docs.limit(0)).count() == 0


def test_close_fingerprints_share_a_key_at_every_size():
    chosen = random.Random(3)
    for count in (10, 10**7, 10**10, 10**13):
        masks = key_masks(count, 3)
        assert count / 2 ** min(mask.bit_count() for mask in masks) <= 2 * simhash.PARTNERS
        for _ in range(500):
            change = sum(1 << bit for bit in chosen.sample(range(64), 3))
            assert any(mask & change == 0 for mask in masks)


def test_links_hold_large_keys_together(spark):
    """A chain of near fingerprints with one key, cut into many small tiles."""
    generator = np.random.default_rng(5)
    prints = [1]
    while len(prints) < 700:
        prints.append(prints[-1] ^ sum(1 << int(bit) for bit in generator.choice(48, 3, False)))
    rows = [(7, own, at, bytes(np.bitwise_count(np.uint64(own) ^ simhash.PIVOTS).tolist())) for at, own in enumerate(prints)]
    keys = spark.createDataFrame(rows, "key long, fingerprint long, node long, distances binary")
    dealt = tiles.deal(keys, "fingerprint", block_rows=50)
    links = dealt.mapInArrow(simhash._links(3), "a long, b long").collect()
    labels = np.arange(len(prints))
    simhash._join(labels, *np.array([(row.a, row.b) for row in links]).T)
    assert labels.tolist() == groups_of(prints)
    assert dealt.groupBy("tile").count().agg(F.max("count")).first()[0] < 200


def plain_variants(texts: list[str | None], shortest: int) -> set[tuple]:
    found = Counter(run.translate(LOWER) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: count for word, count in found.items() if len(word) >= shortest and count >= 2}

    def one_edit(left: str, right: str) -> bool:
        if len(left) > len(right):
            left, right = right, left
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right)) == 1
        return len(left) + 1 == len(right) and any(right[:at] + right[at + 1 :] == left for at in range(len(right)))

    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best
    out = set()
    for word, count in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        out.add((word, forms.get(word), root, count, len(near[word]), counts.get(forms.get(word))))
    return out


@pytest.mark.parametrize("block_rows", [4096, 8])
def test_spelling_variants_match_all_pairs(spark, docs, monkeypatch, block_rows):
    monkeypatch.setattr(spelling, "deal", lambda rows, identity: tiles.deal(rows, identity, block_rows))
    chosen = random.Random(8)
    words = ["".join(chosen.choices("abé", k=7)) for _ in range(60)]
    texts = [" ".join(chosen.choices(words, [at % 7 + 0.01 for at in range(len(words))], k=400)) for _ in range(20)]
    texts += ["running " * 3000, "runnning " * 250, "runnnning runningg Running " * 20, *TEXTS]
    table = spark.createDataFrame([(text, 1, 2) for text in texts], "text string, n int, word int")
    want = plain_variants(texts, 7)
    assert any(row[2] != (row[1] or row[0]) for row in want)
    assert {tuple(row) for row in spelling_variants(table).collect()} == want
    assert spelling_variants(table.limit(0)).count() == 0


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][at : at + 16]) for at in range(0, len(levels[-1]), 16)])
    return levels


def plain_path(levels: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    path = []
    for level in levels[:-1]:
        first = at - at % 16
        path.append((level[first:at], level[at + 1 : first + 16]))
        at //= 16
    return path


def test_proofs_match_plain_trees(spark):
    def leaf(row: tuple, text: str | None) -> str:
        return sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (*row[:4], text)))

    sizes = {None: 3, "": 1, "a": 17, "B": 256, "é": 257, "hot": 4100, **{f"s{at}": 1 for at in range(20)}}
    rows, number = [], 0
    for source, size in sizes.items():
        for at in range(size):
            number += 1
            text = None if at % 50 == 1 else "" if at % 50 == 2 else f"Text {at}"
            rows.append((None if source == "a" and at == 4 else number, source, None if at % 3 else "en", at, text, f"Text {at}" if at % 4 else text))
    rows += [rows[-1], rows[30], rows[30]]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received_text string")
    got = Counter(map(tuple, verify_documents(table.repartition(5)).collect()))

    trees = defaultdict(list)
    for row in rows:
        trees[row[1]].append((row[0] is not None, row[0] or 0, leaf(row, row[4]), row))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    levels = {}
    for name in names:
        trees[name].sort(key=lambda item: item[:3])
        levels[name] = plain_levels([item[2] for item in trees[name]])
    top = plain_levels([levels[name][-1][0] for name in names])
    want = Counter()
    for place, name in enumerate(names):
        for at, (_, _, own, row) in enumerate(trees[name]):
            path = plain_path(levels[name], at) + plain_path(top, place)
            node = leaf(row, row[5])
            for left, right in path:
                node = sha(*left, node, *right)
            proof = sha(*(sibling for run in path for side in run for sibling in side))
            want[(row[0], own, levels[name][-1][0], top[-1][0], proof, node, node == top[-1][0])] += 1
    assert got == want
    assert verify_documents(table.limit(0)).count() == 0
