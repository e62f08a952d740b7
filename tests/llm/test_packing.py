"""Packed sequences give back every text, and fill their bins well."""

import random
from collections import defaultdict

from matchlake.llm.packing import best_fit, pack_documents


def test_texts_come_back_whole(spark):
    rng = random.Random(6)
    texts = [" ".join("é" * rng.randrange(1, 5) for _ in range(rng.choice([3, 40, 64, 128, 129, 700]))) + rng.choice(["", " \n"])
             for _ in range(200)] + ["", None, "  ", "word"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, share string")
    got = pack_documents(docs, (32, 64, 128)).collect()
    parts = defaultdict(list)
    for r in got:
        tokens = 0
        for doc_id, start, text in zip(r.doc_ids, r.starts, r.texts):
            parts[doc_id].append((start, text))
            tokens += len(text.split())
        assert r.n_tokens <= r.capacity and r.capacity == min(c for c in (32, 64, 128) if c >= r.n_tokens)
        assert 0 <= r.n_tokens - tokens <= len(r.doc_ids)
    assert {k: "".join(t for _, t in sorted(p)) for k, p in parts.items()} == {k: t or "" for k, t in enumerate(texts)}
    words = sum(len((t or "").split()) for t in texts)
    assert sum(r.n_tokens for r in got) == words + len(texts)
    assert sum(r.capacity for r in got) < 1.03 * (words + len(texts))
    assert len({r.sequence for r in got}) == len(got)
    assert pack_documents(docs.limit(0)).collect() == []


def test_best_fit_takes_the_fullest_bin_with_room():
    assert best_fit([60, 50, 40, 50], (100,), 0) == [[0, 2], [1, 3]]
    assert best_fit([], (100,), 0) == []
    assert len(best_fit([10] * 10, (20, 100), 16)) == 1  # one long bin costs less than five short ones
