"""Reading the job's own files: a landing folder, a folder of CSV exports
and the ledger file, each against the stored table it mirrors."""

import os

import pytest
from pyspark.sql import functions as F

from matchlake import queries
from matchlake.sources import files, landing, tables


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_landing_folder_reads_as_landing_rows(spark, small, tmp_path):
    stored = (tables.landings(spark, small).where(F.col("file_name").endswith(".json")
                                                  & ~F.col("file_name").contains("/"))
              .groupBy("file_name").agg(F.max_by("content", "modified_at").alias("content"))
              .collect())
    for r in stored:
        with open(tmp_path / r.file_name, "w", encoding="utf-8") as f:
            f.write(r.content)
    (tmp_path / "notes.txt").write_text("not a match file")
    got = files.read_landing_folder(spark, str(tmp_path))
    assert sorted(got.columns) == sorted(["file_name", "modified_at", "size_bytes", "content"])
    assert {(r.file_name, r.content) for r in got.collect()} == \
        {(r.file_name, r.content) for r in stored if r.content != ""}
    usable = landing.usable_documents(got).count()
    assert usable == landing.usable_documents(
        spark.createDataFrame(got.collect(), got.schema)).count()


def test_csv_folder_reads_as_lines(spark, small, tmp_path):
    lines = tables.csv_lines(spark, small)
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").limit(5)
             .collect()]
    chosen = lines.where(F.col("file_name").isin(names))
    by_file = {}
    for r in chosen.collect():
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    for name, numbered in by_file.items():
        text = "\n".join(numbered[k] for k in sorted(numbered)) + "\n"
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as f:
            f.write(text.replace("\n", "\r\n") if name == names[0] else text)
    got = files.read_csv_folder(spark, str(tmp_path))
    assert got.exceptAll(chosen).count() == 0 and chosen.exceptAll(got).count() == 0


def test_ledger_file_round_trip(spark, small, tmp_path):
    missing = files.read_ledger_file(spark, str(tmp_path / "absent"))
    assert missing.count() == 0 and missing.columns == ["file_name", "process_time"]
    zero = tmp_path / "zero.csv"
    zero.write_text("")
    assert files.read_ledger_file(spark, str(zero)).count() == 0
    stored = tables.ledger(spark, small)
    folder = str(tmp_path / "ledger")
    files.append_ledger_file(stored, folder)
    files.append_ledger_file(stored.limit(3), folder)
    back = files.read_ledger_file(spark, folder)
    assert back.count() == stored.count() + 3
    assert stored.exceptAll(back).count() == 0
    assert sorted(os.listdir(folder))


def test_stream_takes_files_in_subfolders_and_may_find_none(spark, tmp_path):
    """Made-up landings: one in a subfolder, whose name is no match number."""
    from matchlake.jobs.ingest import empty_ledger
    from matchlake.streaming import ingest_stream as stream

    landing, store = tmp_path / "landing", f"{tmp_path}/store"
    landing.mkdir()
    run = lambda: stream.ingest_stream(spark, str(landing), store, f"{tmp_path}/checkpoint",
                                       empty_ledger(spark))
    run()
    assert stream.stored_deliveries(spark, store).collect() == []
    (landing / "old").mkdir()
    (landing / "old" / "12.json").write_text("{}")
    (landing / "13.json").write_text("{")
    run()
    refused = {r.file_name: r.reason for r in stream.stored(spark, store, "quarantine").collect()}
    assert refused == {"old/12.json": "bad_name", "13.json": "bad_json"}
    assert stream.stored_deliveries(spark, store).collect() == []


def test_stream_batches_are_limited_by_bytes_not_by_files(spark, tmp_path):
    """Made-up landings: forty small files are one batch, two large ones are two."""
    from matchlake.jobs.ingest import empty_ledger
    from matchlake.streaming import ingest_stream as stream

    landing, store, checkpoint = tmp_path / "landing", f"{tmp_path}/store", tmp_path / "checkpoint"
    landing.mkdir()
    run = lambda: stream.ingest_stream(spark, str(landing), store, str(checkpoint), empty_ledger(spark),
                                       bytes_per_batch=1000)
    batches = lambda: len([n for n in os.listdir(checkpoint / "commits") if n.isdigit()])
    for k in range(40):
        (landing / f"{k}.json").write_text("{}")
    run()
    assert batches() == 1
    for k in (50, 51):
        (landing / f"{k}.json").write_text("{" + " " * 700 + "}")
    run()
    assert batches() == 3
    assert stream.stored(spark, store, "quarantine").count() == 42


def test_many_exported_files_are_looked_up_by_few_tasks(spark, tmp_path):
    for k in range(80):
        (tmp_path / f"file_id={k}").mkdir()
        (tmp_path / f"file_id={k}" / "part.csv").write_text("a\n" + ",".join("x" * 28) + "\n")
    spark.sparkContext.setJobGroup("lookup", "exported files")
    read = queries.read_match_csvs(spark, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("lookup") for s in tracker.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and all(tracker.getStageInfo(s).numTasks < 80 for s in stages)
    assert read.count() == 80
