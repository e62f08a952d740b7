"""Text counts against plain Python, and rules learned from labelled rows."""

import random

from pyspark.sql import functions as F

from matchlake.llm.decision_list import learn, verdict
from matchlake.llm.quality import judge_quality
from matchlake.llm.text_statistics import text_statistics

TEXTS = ["", None, "one", " \n\t ", "a b c a b c", "a a a a a a", "x # $$ é|ü <b>\na\r\n\n a \na\r\na",
         "a b c d a b c d a b", "same line\nsame line\n\n\n same line", "𝒳𝒳 é", "a\x0bb\x0cc d\x1fe"]


def counts(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_counts(spark):
    rng = random.Random(5)
    texts = TEXTS + [" ".join(rng.choice("abcd") for _ in range(rng.randrange(40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = docs.select("doc_id", text_statistics(F.col("text")).alias("s")).collect()
    assert {r.doc_id: tuple(r.s) for r in got} == {k: counts(t) for k, t in enumerate(texts)}


def test_rules_find_two_kinds_of_rows(spark):
    rng = random.Random(1)
    rows = [(x := rng.random(), y := rng.random(), int(x > 0.8 or (y < 0.2 and x < 0.5)))
            for _ in range(3000)]
    rows = spark.createDataFrame(rows, "x double, y double, positive int")
    rules = learn(rows, ["x", "y"])
    right = rows.where((verdict(rules) > 0).cast("int") == F.col("positive")).count()
    assert right > 0.95 * 3000 and len(rules) <= 6
    assert learn(rows.where("positive = 0"), ["x", "y"]) == []
    assert learn(rows.limit(0), ["x", "y"]) == []


def test_verdicts_on_held_out_documents(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(80))
    docs = [(k, plain() if k % 3 else plain().replace(" ", "## "), "en") for k in range(600)]
    docs += [(900, None, "en"), (901, "short", None), (None, plain(), "en"), (902, "a b " * 60, "en")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, n_words string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(0, 600, 2)] + [(4, 1, 1), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert all(kept[k] == (k % 3 > 0) for k in range(600))
    assert (kept[900], kept[901], kept[902], kept[None]) == (False, False, False, True)
    without = judge_quality(docs, labels.limit(0))
    assert without.where("kept").count() == 601
    assert judge_quality(docs.limit(0), labels).count() == 0
