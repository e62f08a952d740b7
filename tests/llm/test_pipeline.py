"""The whole pipeline over a small made-up corpus."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda n=90: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    item = prose(30)
    texts = {k: prose() for k in range(100, 200)}
    texts |= {k: prose().replace(" ", "## ") for k in range(200, 260)}
    texts[101] = texts[100] + " more"
    texts[102] = texts[102] + " " + item
    texts[103] += " token = 0123456789abcdef0123"
    rows = [(k, t, "en", None, len(t)) for k, t in texts.items()] + [(1, None, None, None, None), (2, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200), 0) for k in texts], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {d: t for r in out for d, t in zip(r.doc_ids, r.texts)}
    assert set(kept) == set(range(100, 200)) - {101, 102}
    assert kept[103] == texts[103].replace("token = 0123456789abcdef0123", "[secret]")
    assert kept[104] == texts[104]
