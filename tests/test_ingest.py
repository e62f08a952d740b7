"""Incremental ingest against a plain-Python version of the same batch.

The landed files are the smallest stored table plus made-up odd landings: a
byte-for-byte re-landing, a later changed version of a ledgered file,
truncated JSON, a zero-byte file, a non-numeric name and a name that is not
a match file. The ledger mixes full names, bare stems, a repeated entry and
an entry for a file that is no longer landed.
"""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from compare import diff
from matchlake.jobs.ingest import IngestJob
from matchlake.schemas import FULL_LAYOUT, LANDING, LEDGER
from matchlake.session import fresh_dir
from matchlake.sources import tables


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    base = tables.landings(spark, f"{data_root}/sf0.001").toPandas()
    _, usable = bf.classify(base)
    names = [u[0] for u in usable]
    later = base["modified_at"].max() + pd.Timedelta(days=1)
    first = base[base.file_name == names[0]].iloc[0]
    odd = pd.DataFrame([
        (first.file_name, first.modified_at, first.size_bytes, first.content),   # same bytes again
        (names[1], later, 3, '{"x'),                       # changed version of a ledgered file
        ("999001.json", later, 10, '{"info": {'),          # truncated
        ("999002.json", later, 0, ""),                     # zero bytes
        ("notes_7.json", later, 2, "{}"),                  # not a numbered match file
        ("999003.csv", later, 2, "{}"),                    # not a match file at all
    ], columns=base.columns)
    landed = pd.concat([base, odd], ignore_index=True)
    ledger_rows = [(names[1], "2024-01-01 10:00:00"), (names[2][:-5], "2024-01-01 10:00:01"),
                   (names[2][:-5], "2024-01-01 10:00:01"), ("123.json", "2024-01-01 10:00:02")]
    landed_df = spark.createDataFrame(
        [(r.file_name, r.modified_at.to_pydatetime(), int(r.size_bytes), r.content)
         for r in landed.itertuples(index=False)], LANDING)
    ledger_df = spark.createDataFrame(ledger_rows, LEDGER)
    processed = {n for n, _ in ledger_rows} | {n + ".json" for n, _ in ledger_rows}
    _, usable_all = bf.classify(landed)
    batch = [u for u in usable_all if u[0] not in processed]
    return landed_df, ledger_df, batch


def _job(spark, inputs, layout="full"):
    landed, ledger, _ = inputs
    return IngestJob(spark, landed, ledger, fresh_dir(spark, "test_ingest"), layout=layout,
                     at=F.lit(dt.datetime(2024, 2, 1, 12, 0, 0)))


def _same(got_df, batch):
    got = got_df.select("file_id", "delivery_seq", *FULL_LAYOUT).toPandas()
    ref = bf.deliveries_full(batch)[list(got.columns)]
    assert diff(got, ref) == []


def test_first_run_ingests_the_batch(spark, inputs):
    _same(_job(spark, inputs).run(), inputs[2])


def test_second_run_adds_nothing(spark, inputs):
    job = _job(spark, inputs)
    job.run()
    assert job.run().count() == 0
    entries = job.ledger().toPandas()
    own = set(entries.file_name) - {"123.json"} - {r.file_name for r in inputs[1].collect()}
    assert own == {u[0] for u in inputs[2]}


def test_quarantine_lists_unusable_new_files(spark, inputs):
    job = _job(spark, inputs)
    job.run()
    q = {r.file_name: r.reason for r in job.quarantine().collect()}
    assert q.get("999001.json") == "bad_json"
    assert q.get("notes_7.json") == "bad_name"
    assert "999002.json" not in q and "999003.csv" not in q


def test_restart_after_stops_equals_one_run(spark, inputs):
    job = _job(spark, inputs)
    first = job.plan()
    again = job.plan()                      # restart after planning: same batch
    assert again.batch_id == first.batch_id
    job.write_deliveries(again)
    job.write_deliveries(again)             # a retried write replaces its partition
    job.catch_up()                          # restart until caught up
    _same(job.deliveries().drop("batch"), inputs[2])
    assert job.run().count() == 0


@pytest.mark.parametrize("layout", ["full", "basic", "reported"])
def test_nothing_pending_on_a_new_store(spark, inputs, layout):
    landed, _, _ = inputs
    everything = landed.selectExpr("file_name", "'2024-01-01 10:00:00' AS process_time")
    job = IngestJob(spark, landed, everything, fresh_dir(spark, "test_idle"), layout=layout)
    assert job.run().collect() == [] and job.catch_up().collect() == []


def test_files_enter_quarantine_once(spark, inputs):
    job = _job(spark, inputs)
    job.catch_up()
    names = [r.file_name for r in job.quarantine().collect()]
    assert names and len(names) == len(set(names))


def test_files_are_visible_once_the_ledger_lists_them(spark, inputs):
    landed, ledger, batch = inputs
    store = fresh_dir(spark, "test_commits")
    job = IngestJob(spark, landed, ledger, store, layout="reported", commits=3)
    before = {r.file_name for r in ledger.collect()}
    listed = lambda: {r.file_name for r in job.ledger().collect()} - before
    visible = lambda: {r.file_id for r in job.deliveries().select("file_id").distinct().collect()}
    ids = {name: i for name, i, _ in batch}

    planned = job.plan()
    next(job.commit_parts(planned))
    job.write_deliveries(planned, 2)        # stopped before these were recorded
    assert 0 < len(listed()) < len(batch)
    assert visible() == {ids[name] for name in listed()}

    again = IngestJob(spark, landed, ledger, store, layout="reported", commits=3)
    again.catch_up()
    assert listed() == set(ids) and visible() == set(ids.values())
    assert again.ledger().count() == ledger.count() + len(batch)
    keys = again.deliveries().select("file_id", "delivery_seq")
    assert keys.count() == keys.distinct().count()


def test_changed_files_are_replaced_as_a_whole(spark, inputs):
    """Made-up re-landings: one file loses its second innings, one turns into
    broken text, one lands again unchanged."""
    import json

    landed, _, _ = inputs
    base = landed.where(F.col("content") != "").toPandas()
    _, usable = bf.classify(base)
    store, nothing = fresh_dir(spark, "test_reread"), spark.createDataFrame([], LEDGER)
    first = IngestJob(spark, landed, nothing, store, at=F.lit(dt.datetime(2030, 1, 1)))
    first.run()
    assert first.reread_changed().count() == 0
    (short, _, doc), (broken, broken_id, _), (same, _, whole) = usable[:3]
    doc = {**doc, "innings": doc["innings"][:1]}
    later = dt.datetime(2030, 1, 2)
    changes = [(short, later, 1, json.dumps(doc)), (broken, later, 1, '{"info": '),
               (same, later, 1, json.dumps(whole))]
    now = landed.unionByName(spark.createDataFrame(changes, LANDING))
    job = IngestJob(spark, now, nothing, store, at=F.lit(dt.datetime(2030, 1, 3)))

    _, after = bf.classify(now.toPandas())
    reread = bf.deliveries_full(after)
    reread = reread[reread.file_id.isin([i for n, i, _ in after if n in (short, same)])]
    got = job.reread_changed().select("file_id", "delivery_seq", *FULL_LAYOUT).toPandas()
    assert diff(got, reread[list(got.columns)]) == []

    kept = bf.deliveries_full(usable)
    kept = kept[~kept.file_id.isin(reread.file_id)]
    assert broken_id in set(kept.file_id)
    sizes = lambda *frames: {k: v for f in frames for k, v in f.groupby("file_id").size().items()}
    assert sizes(job.deliveries().select("file_id").toPandas()) == sizes(kept, reread)
    assert [r.reason for r in job.quarantine().where(F.col("modified_at") == later).collect()] == [
        "bad_json"]
    assert job.reread_changed().count() == 0
