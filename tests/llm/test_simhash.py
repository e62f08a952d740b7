"""Fingerprint groups, against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from matchlake.llm import simhash
from test_near_duplicates import components


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    runs = ([" ".join(words[k:k + size]) for k in range(len(words) - size + 1)]
            if len(words) >= size else [" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def expected(rows):
    prints = [plain_fingerprint(text) for _, text in rows]
    named = [k for k, (doc, _) in enumerate(rows) if doc is not None]
    edges = [(a, b) for a, b in combinations(named, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    root = components(edges, range(len(rows)))
    least = {}
    for k in named:
        least[root[k]] = min(rows[k][0], least.get(root[k], rows[k][0]))
    return [(doc, prints[k], None if doc is None else least[root[k]])
            for k, (doc, _) in enumerate(rows)]


def corpus():
    """Texts with more and more changed words, and odd texts."""
    rng = random.Random(11)
    word = lambda: f"W{rng.randrange(2000)}"
    texts = []
    for length in (5, 60, 300):
        base = [word() for _ in range(length)]
        for _ in range(60):
            rate = rng.random() * 0.05
            texts.append(" ".join(word() if rng.random() < rate else w for w in base))
    texts += [texts[70], texts[70].upper(), None, "", " \t\n", "one", "ONE", "two words é",
              "ab " * 80_000]
    rng.shuffle(texts)
    rows = list(enumerate(texts, 3))
    return rows + [(None, texts[0]), (None, None), (7, "another text under a known id")]


@pytest.mark.parametrize("crowd", [simhash.CROWD, 3])
def test_equals_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rows = corpus()
    docs = spark.createDataFrame([(d, x, "extra", 5) for d, x in rows],
                                 "doc_id long, text string, fingerprint string, key int")
    got = [(r.doc_id, r.fingerprint % 2**64, r.component_id)
           for r in simhash.group_fingerprints(docs).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted(expected(rows), key=key)
    assert len({r[2] for r in got}) < len(rows) - 20
    assert simhash.group_fingerprints(docs.limit(0)).collect() == []


@pytest.mark.parametrize("free", [2**64 - 1, 2**37 - 1, 0xF0F0F0F0FF])
def test_close_numbers_agree_on_a_block(free):
    rng = random.Random(5)
    masks = simhash.block_masks(free, 4)
    places = [k for k in range(64) if free >> k & 1]
    assert all(mask & ~free == 0 for mask in masks)
    for _ in range(500):
        change = sum(1 << k for k in rng.sample(places, 4))
        assert any(mask & change == 0 for mask in masks)


def test_a_block_of_many_close_numbers_becomes_one_tree():
    near = np.array([1 << a | 1 << b for a, b in combinations(range(64), 2)], np.uint64)
    far = np.array([2**64 - 1, 2**32 - 1], np.uint64)
    prints = np.concatenate([near, far, near[:3]])
    key = np.repeat([4, 9], [len(near) + 2, 3])
    root = simhash.link_runs(key, prints, 4)
    assert set(root[:len(near)]) == {0}
    assert root[len(near):].tolist() == [len(near) + k for k in (0, 1)] + [len(near) + 2] * 3
