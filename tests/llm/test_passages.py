"""Repeated passages, against a dictionary of all windows."""

import random
from collections import Counter

import pytest

from matchlake.llm import passages

SCHEMA = "doc_id long, text string, start int"


def expected(rows, window):
    texts = {i: (t or "").split() for i, t, _ in rows}
    count = Counter(tuple(w[k:k + window]) for w in texts.values()
                    for k in range(len(w) - window + 1))
    out = {}
    for i, words in texts.items():
        gone = set()
        for k in range(len(words) - window + 1):
            if count[tuple(words[k:k + window])] > 1:
                gone.update(range(k, k + window))
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def corpus(seed):
    """Random words with shared passages, copies, edits, periodic and odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "the", "of", "x%d" % rng.randrange(400), "long" * 5 + str(rng.randrange(9))])
    passage = [[word() for _ in range(rng.randrange(30, 90))] for _ in range(6)]
    texts = []
    for _ in range(120):
        words = [word() for _ in range(rng.randrange(0, 150))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            part = list(rng.choice(passage))
            if rng.random() < 0.5 and part:
                part[rng.randrange(len(part))] = "edited"
            words[at:at] = part[rng.randrange(10):]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += [texts[3], texts[3], "", None, "   ", "one", "again " * 300, "é ü " * 40,
              " ".join(str(k) for k in range(5000)), " ".join(str(k) for k in range(2500, 2600))]
    return [(i, t, 7) for i, t in enumerate(texts)]


@pytest.mark.parametrize("window, crowded", [(35, 100_000), (35, 100), (20, 100_000)])
def test_equals_all_windows_counted(spark, monkeypatch, window, crowded):
    monkeypatch.setattr(passages, "CROWDED_WORDS", crowded)
    rows = corpus(window)
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(rows, window)
    assert sum(r.n_removed for r in got) > 1000


def test_small_indexes_find_the_same(spark):
    """The shard limit only decides where an index ends."""
    import pyarrow as pa
    words = lambda *x: b"".join(k.to_bytes(4, "little") for k in x)
    rows = [(1, 10, 1, words(5, 6, 7, 8)), (1, 11, 1, words(6, 7, 8, 9)), (2, 12, 2, words(1, 2, 3))]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(c) for c in zip(*rows)], ["anchor", "run", "copies", "words"])
    out = [r for b in passages._searched(iter([batch.slice(0, 1), batch.slice(1)]), 3)
           for r in b.to_pylist()]
    assert {(r["run"], r["low"], r["high"]) for r in out} == {(10, 1, 2), (11, 0, 1), (12, 0, 1)}


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text, 0), (1, text, 0), (None, "y " + text[3:], 0), (2, "plain", 0)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 60, 0), (1, 60, 60), (1, 60, 60), (2, 1, 0)]


@pytest.mark.parametrize("crowded", [100_000, 0])
def test_passages_shared_only_with_rows_without_id(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED_WORDS", crowded)
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    shared = words("s", 50)
    rows = [(1, " ".join(words("a", 40) + shared + words("b", 40)), 0), (2, " ".join(words("e", 90)), 0),
            (None, " ".join(words("c", 40) + shared + words("d", 40)), 0), (None, None, 0)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 0, 0), (0, 130, 0), (1, 130, 50), (2, 90, 0)]


def test_texts_of_one_word_take_few_rows(spark):
    """300 long texts that repeat one word, all of them repeated passages."""
    rows = [(k, "same " * (20_000 + k), 0) for k in range(300)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.n_removed for r in got} == {k: 20_000 + k for k in range(300)}

    import pyarrow as pa
    run = pa.RecordBatch.from_pydict({"anchor": [1], "run": [2], "copies": [1], "words": [b"abcd" * 9000]})
    (windows,) = passages._windows(iter([run]), 35)
    assert windows.select(["low", "high", "copies"]).to_pylist() == [{"low": 0, "high": 8966, "copies": 8966}]


def test_no_rows(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
