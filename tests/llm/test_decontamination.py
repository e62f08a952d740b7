"""Benchmark items in texts, against plain edit distances to every substring."""

import random

import pyarrow as pa

from matchlake.llm import decontamination as dec


def fewest_edits(item, text):
    cost = [0] * (len(text) + 1)
    for k, c in enumerate(item, 1):
        new = [k]
        for j, t in enumerate(text, 1):
            new.append(min(cost[j] + 1, new[-1] + 1, cost[j - 1] + (c != t)))
        cost = new
    return min(cost)


def edited(rng, text, times):
    text = list(text)
    for _ in range(times):
        at = rng.randrange(len(text))
        rng.choice([lambda: text.pop(at), lambda: text.insert(at, "q"),
                    lambda: text.__setitem__(at, "z")])()
    return "".join(text)


def test_equals_edit_distances(spark, monkeypatch):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["the", "of", "lyer", "ation", "wh", "sten", "or"]) for _ in range(n))
    items = [(k, prose(rng.randrange(8, 40))) for k in range(12)]
    texts = []
    for k in range(120):
        text = prose(rng.randrange(30))
        if k % 2:
            item = rng.choice(items)[1]
            text += " " + edited(rng, item, rng.randrange(0, len(item) // 7)) + " " + prose(5)
        texts.append(text)
    texts += ["", None, items[0][1].upper().replace(" ", "\n"), items[0][1], items[1][1] * 3]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    rows = items + [(90, None), (91, ""), (92, "short"), (None, items[3][1])]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    expected = {}
    for k, text in enumerate(texts):
        text = " ".join((text or "").lower().split())
        for i, item in rows:
            if item and len(item) >= 8:
                edits = fewest_edits(item, text)
                if edits <= min(int(0.1 * len(item)), (len(item) - 8) // 8):
                    expected[k, i] = edits
    for limit in (dec.ITEM_CHARS, 500):
        monkeypatch.setattr(dec, "ITEM_CHARS", limit)
        got = dec.find_benchmark_items(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id): r.edits for r in got} == expected
        assert len(got) == len(expected) > 40
        clean = dec.drop_contaminated(docs, benchmark)
        assert clean.columns == docs.columns
        assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {k for k, _ in expected}
    assert dec.find_benchmark_items(docs, benchmark.limit(0)).collect() == []
    assert dec.find_benchmark_items(docs.limit(0), benchmark).collect() == []


def test_frequent_phrases_are_counted_in_parts(monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    prose = lambda n: " ".join(rng.choice([" of the same", word(), word(), word()]) for _ in range(n))
    known = [prose(12) for _ in range(5)]
    items = dec.Items(list(range(5)), known, 0.1)
    texts = pa.array([" ".join([prose(9), edited(rng, known[k], k % 3), prose(20), known[k - 1]]) for k in range(5)])
    whole = sorted(items.search(texts))
    assert {f[:2] for f in whole} >= {(k, i % 5) for k in range(5) for i in (k, k - 1)}
    monkeypatch.setattr(dec, "PLACES", 50)
    assert sorted(items.search(texts)) == whole


def test_long_items_quoted_in_part(spark):
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choices("abcdefgh  ", k=n)).replace("  ", " é")[:n].strip()
    long, short = prose(2000), prose(400)
    quotes = {"start": long[:460], "middle": long[777:1240], "edited": edited(rng, long[900:1400], 20),
              "end": long[-460:], "whole": edited(rng, long, 50), "little": long[500:700], "short item": short[:330]}
    docs = spark.createDataFrame([(k, f"{prose(50)} {q} {prose(900)}") for k, q in quotes.items()],
                                 "doc_id string, text string")
    benchmark = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    got = dec.find_benchmark_items(docs, benchmark).collect()
    assert {r.doc_id: (r.item_id, r.in_part) for r in got} == {
        "start": (1, True), "middle": (1, True), "edited": (1, True), "end": (1, True), "whole": (1, False)}
    assert len(got) == 5 and {r.edits for r in got if r.doc_id in ("start", "middle", "end")} == {0}
    assert {r.doc_id for r in dec.drop_contaminated(docs, benchmark).collect()} == {"little", "short item"}
