"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from farelab.llm import identity
from farelab.llm.passages import remove_repeats
from farelab.llm.simhash import near_duplicates, simhash

# Made-up texts: null, empty, blank, short, repeated, and long ones that share passages.
random.seed(7)
WORDS = ["".join(random.choices("abcdeé", k=random.randint(1, 6))) for _ in range(80)]
LONG = [" ".join(random.choices(WORDS, k=n)) for n in (120, 200, 90, 400)]
TEXTS = [None, "", " \n ", "a", "A", "a  b", "a b", *LONG, LONG[0], LONG[1].replace(" ", "  ", 3), LONG[2] + LONG[0][50:380], LONG[3][:700] + "x" + LONG[3][701:], "z" * 900]


@pytest.fixture()
def documents(spark):
    rows = [(k, x, "other") for k, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


@pytest.mark.parametrize("collide", [False, True])
def test_exact_duplicates(documents, monkeypatch, collide):
    if collide:
        monkeypatch.setattr(identity, "value_hash", lambda value: F.pmod(F.xxhash64(value), F.lit(3)))
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", x or "") for x in TEXTS]
    got = {r.doc_id: r for r in identity.exact_duplicates(documents, block_chars=150).collect()}
    for k, text in enumerate(plain):
        assert got[k].keep_id == plain.index(text) and got[k].group_size == plain.count(text)
        assert got[k].kept == (plain.index(text) == k) and got[k].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("crowded", [1, 1000])
def test_repeated_passages(documents, crowded):
    texts, seen = [(x or "").encode() for x in TEXTS], {}
    for text in texts:
        for k in range(len(text) - 199):
            seen[text[k : k + 200]] = seen.get(text[k : k + 200], 0) + 1
    got = {r.doc_id: r for r in remove_repeats(documents, crowded=crowded).collect()}
    for number, text in enumerate(texts):
        gone = {at for k in range(len(text) - 199) if seen[text[k : k + 200]] > 1 for at in range(k, k + 200)}
        assert bytes(got[number].kept) == bytes(b for k, b in enumerate(text) if k not in gone)
        assert (got[number].n_bytes, got[number].n_removed) == (len(text), len(gone))
        assert got[number].n_spans == sum(k - 1 not in gone for k in gone)


@pytest.mark.parametrize("node_rows", [2, 100_000])
def test_near_duplicates(documents, node_rows):
    prints = [simhash((x or "").encode(), 1) for x in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 4) for x in prints]
    got = {r.doc_id: r for r in near_duplicates(documents, shingle_words=1, max_bits=4, node_rows=node_rows).collect()}
    assert [got[k].component_id for k in range(len(TEXTS))] == group
    assert [int(got[k].fingerprint, 16) for k in range(len(TEXTS))] == prints


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert identity.exact_duplicates(empty).isEmpty() and remove_repeats(empty).isEmpty() and near_duplicates(empty).isEmpty()


def _fingerprint(text: str | None) -> int:
    """The fingerprint by its definition, one shingle and bit after another."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_follow_their_definition(spark):
    random, words = Random(8), [f"w{k}" for k in range(40)]
    texts = [None, "", "One", "one", "one TWO", "É é\tx", "É é x"] + [" ".join(random.choices(words, k=60)) for _ in range(30)]
    texts += [t.rsplit(" ", k)[0] + " end" * k for t in texts[7:27] for k in (0, 1)]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=3, max_bits=2).orderBy("doc_id").collect()
    want = [_fingerprint(t) for t in texts]
    assert [int(r.fingerprint, 16) for r in got] == want
    group = list(range(len(texts)))
    for _ in group:
        group = [min(g for g, y in zip(group, want, strict=True) if (x ^ y).bit_count() <= 2) for x in want]
    assert [r.component_id for r in got] == group
