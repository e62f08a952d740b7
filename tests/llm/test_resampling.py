"""Resampling towards a target corpus, against plain Python."""

import hashlib
import math
import random
import re
import zlib

from matchlake.llm import resampling


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       "".join(c.lower() if c.isascii() else c for c in text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(docs, target, percent=25):
    bucket = lambda f: zlib.crc32(f.encode()) % 10000
    s, t = [0] * 10000, [0] * 10000
    for counts, texts in ((s, [x for _, x in docs]), (t, target)):
        for text in texts:
            for f in runs(text)[1]:
                counts[bucket(f)] += 1
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000))))
    out, may = [], []
    for doc_id, text in docs:
        words, found = runs(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
            if len(words) >= 20:
                may.append((-score, doc_id, len(found)))
        out.append((doc_id, len(found), weight, score))
    rank = {key: k for k, key in enumerate(sorted(may)[:len(may) * percent // 100], 1)}
    words_of = {(d, len(runs(x)[1])): len(runs(x)[0]) for d, x in docs}
    return [(d, n, w, sc, rank.get((-sc, d, n)) if sc is not None and words_of[d, n] >= 20 else None)
            for d, n, w, sc in out]


def corpus():
    rng = random.Random(3)
    word = lambda: rng.choice(["Alpha", "beta", "gämma", "Δέλτα", "x1", "７", "don't", "a_b", "É"])
    docs = [(k, " ".join(word() for _ in range(rng.randrange(60)))) for k in range(200)]
    return docs + [(900, None), (901, ""), (902, "\0 \n"), (None, "alpha " * 30), (None, None),
                   (903, "one"), (904, "a\0b\0c " * 20), (905, "beta-alpha " * 5000)]


def test_equals_plain_python(spark):
    docs, target = corpus(), ["alpha beta x1", None, "", "Alpha x1 x1 don't"]
    got = resampling.resample_towards(
        spark.createDataFrame([(d, x, "extra", 1) for d, x in docs],
                              "doc_id long, text string, weight string, rank int"),
        spark.createDataFrame([(x, "e") for x in target], "text string, doc_id string"))
    key = lambda r: tuple((x is None, x) if x is not None else (True, 0) for x in r)
    assert (sorted((tuple(r) for r in got.collect()), key=key)
            == sorted(expected(docs, target), key=key))
    assert got.where("rank = 1").count() == 1


def test_long_texts_are_read_in_stretches(monkeypatch):
    import pyarrow as pa
    texts = pa.array(["Ab cd, ef", None, "", "gh", "ij kl " * 50])
    count = lambda: sorted((int(t), int(n), int(b)) for part in resampling.features(texts, 3, 1000)
                           for t, n, b in zip(*part))
    whole = count()
    monkeypatch.setattr(resampling, "STRETCH", 4)
    assert count() == whole
    assert len(whole) == 6 + 1 + (100 + 99 + 98)


def test_repeated_ids_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(25))
    docs = spark.createDataFrame([(4, text)] * 8, "doc_id long, text string")
    target = docs.select("text")
    got = resampling.resample_towards(docs, target, percent=50)
    assert sorted(r["rank"] or 0 for r in got.collect()) == [0, 0, 0, 0, 1, 2, 3, 4]
    assert resampling.resample_towards(docs.limit(0), target).collect() == []
    assert resampling.resample_towards(docs, target.limit(0)).count() == 8
