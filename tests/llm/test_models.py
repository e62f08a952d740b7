"""Trained models: exact sums, plain recounts and held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from matchlake.llm import language_model, perplexity, toxicity
from matchlake.llm.toxicity import score_toxicity

ODD = [(9001, None, None), (9002, "", "en"), (9003, " \n", "xx"), (None, "the cat", "en"), (9004, "q" * 3000, "en")]
DOCS = "doc_id long, text string, lang string"


def prose(rng, n, words=("the", "cat", "sat", "on", "a", "mat", "dog")):
    """Made-up text in which each word narrows down the next one."""
    at, out = 0, []
    for _ in range(n):
        at = (at + rng.choice([1, 1, 1, 2])) % len(words)
        out.append(words[at] if rng.random() < 0.9 else f"r{rng.randrange(300)}")
    return " ".join(out)


def test_trigram_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    texts = [prose(rng, 30) for _ in range(60)]
    model = perplexity.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    known = perplexity._tokens(pa.array([" ".join(sorted({w for t in texts for w in t.split()}))]))[0][2:]
    unknown = np.array([12345], np.uint64)
    for context in ("the cat", "mat dog", "unseen words", "cat unseen", "unseen cat", ""):
        before = perplexity._tokens(pa.array([context]))[0][-3:-1]
        each = [model.shares(np.append(before, word))[0] for word in (*known, unknown[0])]
        assert abs(sum(each) - 1) < 1e-4 and min(each) > 0


def test_perplexity_keeps_prose(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, 40) if k % 4 else " ".join(f"##{rng.random()}" for _ in range(40)), "en") for k in range(400)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 400, 3)], "doc_id long, quality int")
    got = perplexity.judge_perplexity(docs, labels, trusted=50, quantile=0.99).collect()
    kept = {r.doc_id: r.kept for r in got}
    assert len(got) == 405 and not any(kept[k] for k in range(0, 400, 4))
    assert sum(kept[k] for k in range(400) if k % 4) > 285
    assert all(r.kept for r in perplexity.judge_perplexity(docs, labels.limit(0)).collect())
    assert perplexity.judge_perplexity(docs.limit(0), labels).collect() == []


def test_few_trusted_documents_set_a_limit(spark):
    rng = random.Random(5)
    poor = lambda: " ".join(f"##{rng.random()}" for _ in range(40))
    rows = [(k, prose(rng, 40) if k % 4 else poor(), "en" if k % 20 != 1 else "de") for k in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 400, 3)] + [(5000, 1)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in perplexity.judge_perplexity(docs, labels).collect()}
    assert len(kept) == 400 and not any(kept[k] for k in range(0, 400, 4))
    assert sum(kept[k] for k in range(400) if k % 4) > 270
    assert sum(kept[k] for k in range(1, 400, 20)) >= 18  # few of them are labelled
    one = labels.where("doc_id = 3")
    assert all(r.kept and r.limit is None for r in perplexity.judge_perplexity(docs, one).collect())


def test_text_probabilities(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARED_WORDS", 900)  # leaves words for the join
    rng = random.Random(3)
    rows = [(k, prose(rng, 300) + f" only{k} twin{k // 2} {'A' * (k % 3)}", "en") for k in range(600)] + ODD
    docs = spark.createDataFrame(rows, DOCS).coalesce(1)
    got = language_model.score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    tokens = {i: [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None] for i, t, _ in rows}
    count = Counter(w for i, own in tokens.items() if i is not None and i % 10 for w in own)
    total = sum(count.values())
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (r.learned, r.n_tokens, r.train_tokens) == (bool(r.doc_id and r.doc_id % 10), len(own), total)
        assert r.n_known == sum(count[w] > 0 for w in own) and abs(r.base_score - base) < 1e-4
    held = [r for r in got if not r.learned and r.n_tokens > 9]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 3 * len(held)
    none = language_model.score_texts(docs, F.lit(False)).collect()
    assert {r.n_tokens for r in none} == {r.n_tokens for r in got} and not any(r.score for r in none)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    size, symbols = language_model.SIZE, 1000
    model = language_model.Model(*[None] * 5, *(rng.normal(0, 0.5, shape).astype(np.float32) for shape in (
        (symbols + 1, size), (symbols, size), (2, size), (symbols,))))
    far, near, total = model.tables()
    for a, b in ((0, 5), (symbols, symbols), (700, 1)):
        assert abs(np.exp((far[a] + near[b] - total[a, b]).astype(float)).sum() - 1) < 1e-3


def test_toxicity_learns_from_short_texts_and_scores_all(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LONGEST_LEARNED", 2000)
    rng = random.Random(6)
    rows = [(k, prose(rng, 60) + " grumbold" * (k % 2), "en", k, "x") for k in range(300)]
    rows += [(k, prose(rng, 500_000) + " grumbold" * (k % 2), "en", k, "x") for k in (300, 301)] + rows[:2]
    docs = spark.createDataFrame(rows, DOCS + ", toxic long, score string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(302)], "doc_id long, toxic int")
    learned, train = [], toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda texts, *rest: learned.extend(
        len(t) for t in texts.to_pylist()) or train(texts, *rest))
    got = score_toxicity(docs, labels, F.lit(True)).collect()
    assert len(learned) == 302 and max(learned) <= 2000
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    one, again = (r.score for r in got if r.doc_id == 1)
    assert abs(one - again) < 1e-6  # single-precision sums depend on the batch
    assert next(r.score for r in got if r.doc_id == 301) > 0.7


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(k, prose(rng, rng.randrange(5, 200)) + (" grumbold" + rng.choice(["", "s", "ish"]) + " end" if k % 5 == 0 else ""),
             rng.choice(["en", "de"])) for k in range(900)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(900)] + [(9001, None)], "doc_id long, toxic int")
    got = score_toxicity(docs, labels, F.col("doc_id") % 3 != 1).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id and r.doc_id < 900 and r.doc_id % 3 == 1]
    assert sum((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    assert sum(r.flagged == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    assert {r.score for r in score_toxicity(docs, labels.limit(0), F.lit(True)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels, F.lit(True)).collect() == []
