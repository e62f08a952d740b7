"""The corpus jobs over stored tables, against plain Python.

The tables are made up: repeated rows, columns named like results, a text of
several megabytes, nulls and empty texts.
"""

import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchlake.llm import queries

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, n_words string, "
           "kept string, score string, component_id string, toxic string, key string")
LONG = 7


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    prose = lambda n: [f"w{int(rng.random() ** 2 * 5000)}" for _ in range(n)]
    passages = {n: prose(n) for n in (34, 35, 80)}
    texts = {}
    for k in range(20, 140):
        words = prose(rng.randrange(1, 150))
        if k % 3 == 0:
            at = rng.randrange(len(words))
            words[at:at] = passages[rng.choice([34, 35, 80])]
        texts[k] = "".join(w + rng.choice([" ", " ", "\n", " \t"]) for w in words)
    twice = " ".join(prose(40))
    texts |= {1: None, 2: "", 3: " \n", 4: "one", 5: f"{twice} and {twice}", 6: "x " * 90,
              LONG: " ".join(prose(600_000)), 8: texts[21].upper(), 9: texts[21] + "Ä # $", 10: "é" * 9000}
    found = [(k, t, "en", "s", len(t or ""), *["x"] * 6) for k, t in texts.items()]
    return found + [r for r in found if r[0] in (1, 2, 5, 50, 51)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).repartition(6).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(r[0] % 4 > 0), int(r[0] % 5 == 0)) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, "some words that no text holds")], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def in_order(found):
    return sorted(found, key=lambda r: (r[0], str(r)))


def test_repeated_passages(spark, rows, folder):
    windows = lambda words: [hash(tuple(words[k:k + 35])) for k in range(len(words) - 34)]
    times = Counter(w for r in rows for w in windows(words_of(r[1])))
    expected = []
    for doc_id, text, *_ in rows:
        words = words_of(text)
        gone = {k + n for k, w in enumerate(windows(words)) if times[w] > 1 for n in range(35)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((doc_id, len(words), len(gone), sha256(left.encode()).hexdigest()))
    got = queries.repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert in_order(map(tuple, got.collect())) == in_order(expected)


def test_near_duplicates(spark, rows, folder):
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc_id] = set(zip(words, words[1:])) or {tuple(words)} - {()}
    least = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((least[a], least[b]))
                least = {k: low if v == high else v for k, v in least.items()}
    got = queries.near_duplicates(spark, folder).collect()
    assert in_order(map(tuple, got)) == in_order(
        (r[0], len(sets[r[0]]), least[r[0]], least[r[0]] == r[0]) for r in rows)


def test_quality_verdicts(spark, rows, folder):
    expected = []
    for doc_id, text, *_ in rows:
        words, lines = words_of(text), [x for x in (text or "").split("\n") if words_of(x)]
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + n for k, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for n in range(3)}
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                         len(lines) - len(set(lines)), len(repeated),
                         len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    got = queries.quality_verdicts(spark, folder).collect()
    assert in_order((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                     r.base_failed) for r in got) == in_order(expected)
    assert not any(r.kept and r.base_failed for r in got)


def test_parts_held_out_by_models(spark, rows, folder):
    ids = sorted(r[0] for r in rows)
    toxic = queries.toxicity_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in toxic) == ids
    for r in toxic:
        assert r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    scored = queries.text_probabilities(spark, folder).collect()
    assert sorted(r.doc_id for r in scored) == ids
    learned = lambda i: crc32(str(i).encode()) % 10 != 0
    tokens = sum(len(words_of(r[1])) + 1 for r in rows if learned(r[0]))
    assert all(r.held_out != learned(r.doc_id) and r.train_tokens == tokens for r in scored)


def test_packed_and_searched_texts_stay_whole(spark, rows, folder):
    found = queries.secret_spans(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert queries.contaminated_documents(spark, folder).collect() == []
    packed = queries.packed_sequences(spark, folder)
    sizes = packed.select(F.explode(F.arrays_zip("doc_ids", "texts")).alias("p")).groupBy("p.doc_ids").agg(
        F.sum(F.size(F.filter(F.split("p.texts", r"[ \t-\r]+"), lambda w: w != ""))).alias("n"))
    expected = Counter()
    for doc_id, text, *_ in rows:
        expected[doc_id] += len(words_of(text))
    assert {r.doc_ids: r.n for r in sizes.collect() if r.n} == {k: n for k, n in expected.items() if n}


def test_pipeline_with_odd_and_with_empty_tables(spark, rows, folder, tmp_path):
    out = corpus_pipeline.run(spark, folder).select(F.explode("doc_ids").alias("doc_id")).distinct()
    assert LONG in {r.doc_id for r in out.collect()}
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
