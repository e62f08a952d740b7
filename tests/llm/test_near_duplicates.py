"""Near duplicates, against a comparison of all pairs."""

import random

import numpy as np
import pytest

from matchlake.llm import near_duplicates as near
from matchlake.llm.components import connected_components


def components(edges, nodes):
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in edges:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


def expected(rows, size):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = ({tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
                   if len(words) >= size else {tuple(words)} if words else set())
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = components(edges, sets)
    return {i: (len(s), found[i], found[i] == i) for i, s in sets.items()}


def corpus(seed, copies=150):
    """Copies of a few texts with more and more changed words, and odd texts."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = []
    for _ in range(4):
        base = [word() for _ in range(rng.randrange(60, 200))]
        for _ in range(copies):
            rate = rng.random() * 0.16
            texts.append(" ".join(word() if rng.random() < rate else w for w in base))
    texts += [texts[0], texts[0].upper(), "", None, " \n", "one", "ONE", "two words", "Two Words é",
              "x " * 3000]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("size, block", [(2, 2_000_000), (2, 3000), (5, 2_000_000)])
def test_equals_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    rows = corpus(size)
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected(rows, size)


def test_sets_are_held_only_against_those_with_a_rare_shingle_in_common(monkeypatch):
    rng = np.random.default_rng(5)
    template = np.arange(60)
    page = lambda: np.unique(np.concatenate([template, rng.integers(100, 10**9, 40)])).astype(np.uint64)
    pages = [page() for _ in range(600)]
    copies = [np.append(pages[k % 7], np.uint64(2 * 10**9 + k)) for k in range(200)]
    compared, overlaps = [], near._overlaps
    monkeypatch.setattr(near, "_overlaps", lambda *a: compared.append(len(a[-1])) or overlaps(*a))
    root = near.link_sets(pages + copies, 80)
    assert root[:600].tolist() == list(range(600))
    assert root[600:].tolist() == [k % 7 for k in range(200)]
    assert sum(compared) < 2 * len(root)  # all pairs would be 320,000


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_linked_sets_equal_all_pairs(percent):
    rng = np.random.default_rng(percent)
    for _ in range(40):
        sets = [np.unique(rng.integers(0, 14, rng.integers(1, 14))).astype(np.uint64) for _ in range(40)]
        plain = [set(s.tolist()) for s in sets]
        edges = [(a, b) for a in range(40) for b in range(a) if
                 100 * len(plain[a] & plain[b]) >= percent * len(plain[a] | plain[b])]
        assert near.link_sets(sets, percent).tolist() == list(components(edges, range(40)).values())


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(3, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (9, "other", "c"),
            (None, text, "d"), (None, None, "e"), (7, "", "f"), (8, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    out = near.drop_near_duplicates(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.kept or "") for r in out.collect()) == [
        (0, "d"), (0, "e"), (2, "b"), (7, "f"), (8, ""), (9, "c")]
    assert near.drop_near_duplicates(docs.limit(0)).collect() == []


def test_components_of_paths_and_stars(spark):
    edges = ([(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 540)]
             + [(7, 7), (3, 2), (2, 3)])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = components(edges, {n for e in edges for n in e})
    del expected[7]  # linked with nothing but itself
    assert {r.node: r.component for r in got} == expected
    assert len(got) == len(expected)
