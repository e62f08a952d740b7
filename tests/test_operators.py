"""Distributed operators on small hand-built rows, with buckets and
partitions small enough that every cross-bucket and cross-partition path
runs: the file-order fill and dense global positions."""

import random

import pytest
from pyspark.sql import functions as F

from matchlake.operators.fill import fill_in_order
from matchlake.operators.ranking import global_positions


def _fill_expected(rows):
    prev_num = prev_city = None
    out = {}
    for fid, num, city in sorted(rows):
        fnum = num if num is not None else (prev_num + 1 if prev_num is not None else None)
        fcity = city if city is not None else prev_city
        out[fid] = (fnum, num is None and fnum is not None, fcity,
                    city is None and fcity is not None)
        prev_num, prev_city = fnum, fcity
    return out


def _headers(seed, n=60):
    rnd = random.Random(seed)
    ids = sorted(rnd.sample(range(1, 400), n))   # sparse ids: some buckets empty
    rows = []
    for k, fid in enumerate(ids):
        # Leading gaps, runs of gaps across bucket edges, and repeated values.
        num = None if (k < 3 or rnd.random() < 0.4) else rnd.randint(1, 9)
        city = None if (k < 2 or rnd.random() < 0.5) else rnd.choice(["Dorvale", "Eastport"])
        rows.append((fid, num, city))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("buckets", [1, 3, 17, 100])
def test_fill_in_order_across_buckets(spark, seed, buckets):
    rows = _headers(seed)
    df = spark.createDataFrame(rows, "file_id long, match_number int, city string")
    got = {r.file_id: (r.match_number, r.match_number_filled, r.city, r.city_filled)
           for r in fill_in_order(df, buckets=buckets).collect()}
    assert got == _fill_expected(rows)


def test_fill_with_no_known_value(spark):
    rows = [(1, None, None), (2, None, None)]
    df = spark.createDataFrame(rows, "file_id long, match_number int, city string")
    got = sorted(tuple(r) for r in fill_in_order(df).select(
        "file_id", "match_number", "match_number_filled", "city", "city_filled").collect())
    assert got == [(1, None, False, None, False), (2, None, False, None, False)]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_global_positions_dense_and_ordered(spark, partitions):
    rnd = random.Random(partitions)
    # Repeated sort keys with a unique tie-break, and NULL keys.
    rows = [(rnd.choice([None, 1, 2, 2, 3, 5]), f"n{i:03d}") for i in range(80)]
    df = spark.createDataFrame(rows, "k int, name string")
    order = [F.col("k").asc_nulls_last(), F.col("name").asc()]
    got = [(r.k, r.name, r.position) for r in
           global_positions(df, order, partitions=partitions).orderBy("position").collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert [(k, n) for k, n, _ in got] == expected
    assert [p for *_, p in got] == list(range(1, len(rows) + 1))


def test_positions_of_many_rows(spark):
    """Enough rows that key ranges are sampled, with all columns read back."""
    df = spark.range(400_000).select(F.xxhash64("id").alias("k"), F.col("id").cast("string").alias("name"))
    got = global_positions(df, [F.col("k"), F.col("name")], partitions=16)
    seen = got.agg(F.count_distinct("position"), F.min("position"), F.max("position"),
                   F.count_distinct("name", "k")).first()
    assert tuple(seen) == (400_000, 1, 400_000, 400_000)


def test_one_outlying_id_does_not_fill_one_bucket(spark):
    rows = spark.range(20_000).unionByName(spark.range(10**12, 10**12 + 1)).selectExpr(
        "id AS file_id", "IF(id % 7 = 0, int(id), NULL) AS match_number", "'x' AS city")
    got = fill_in_order(rows, buckets=8)
    assert got.where("file_id < 20000 AND match_number <> file_id").count() == 0
