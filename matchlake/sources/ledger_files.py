"""Processed-files ledgers kept as CSV files, one for each landing folder.

A ledger file has the header ``file name,process time`` and then one entry for
each processed file. All ledgers are read, extended and replaced together: a
ledger is one row while it is worked on and one file of its own when stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.sources.csv_text import split_fields, split_records
from matchlake.sources.files import LEDGER_FILE_COLUMNS
from matchlake.sources.ledger import TIME_FORMAT, entry_file_name

HEADER = ",".join(LEDGER_FILE_COLUMNS)


def _records(content: str = "content") -> Column:
    """The entries of a ledger file as written; blank lines are none."""
    lines = split_records(F.coalesce(F.col(content), F.lit("")))
    return F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda r: r != "")


def ledger_file_entries(files: DataFrame) -> DataFrame:
    """The entries of ledger ``files`` (ledger_id, content) in file order:
    ledger_id, entry_no, entry (the name as stored), file_name (the full name)
    and process_time. A missing field is ''."""
    field = lambda k: F.coalesce(F.get(split_fields("record"), F.lit(k)), F.lit(""))
    return (files.select("ledger_id", F.posexplode(_records()).alias("pos", "record"))
            .select("ledger_id", (F.col("pos") + 1).cast("int").alias("entry_no"),
                    field(0).alias("file_name"), field(1).alias("process_time"))
            .select("ledger_id", "entry_no", F.col("file_name").alias("entry"),
                    entry_file_name().alias("file_name"), "process_time"))


def _quoted(text: Column) -> Column:
    return F.when(text.rlike('[",\r\n]'), F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def with_finished(files: DataFrame, finished: DataFrame) -> DataFrame:
    """Ledger ``files`` (ledger_id, content) with the ``finished`` match files
    (ledger_id, file_name, finished_at) that they do not list yet.

    Each file is added once, with its earliest time, in the order of these
    times. Earlier entries stay as they are. A ledger that only ``finished``
    names is created.
    """
    listed = ledger_file_entries(files).select("ledger_id", "file_name").distinct()
    new = (finished.select("ledger_id", entry_file_name().alias("file_name"), "finished_at")
           .groupBy("ledger_id", "file_name").agg(F.min("finished_at").alias("at"))
           .join(listed, ["ledger_id", "file_name"], "left_anti")
           .groupBy("ledger_id").agg(F.array_sort(F.collect_list(F.struct("at", "file_name")))
                                     .alias("new")))
    line = lambda e: F.concat(_quoted(e["file_name"]), F.lit(","), F.date_format(e["at"], TIME_FORMAT))
    known = finished.select("ledger_id").distinct()
    lines = F.concat(F.array(F.lit(HEADER)), _records(),
                     F.coalesce(F.transform("new", line), F.array().cast("array<string>")))
    return (files.select("ledger_id", "content").join(known, "ledger_id", "full")
            .join(new, "ledger_id", "left")
            .select("ledger_id", F.concat(F.array_join(lines, "\n"), F.lit("\n")).alias("content")))


def write_ledger_files(files: DataFrame, folder: str) -> None:
    """Store each ledger as the one file of ``folder/ledger_id=<id>``. Other
    ledgers of the folder stay."""
    (files.select("ledger_id", F.col("content").alias("value")).repartition("ledger_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
     .partitionBy("ledger_id").text(folder))


def read_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """All ledgers of ``folder`` (ledger_id, content)."""
    return (spark.read.schema("value string, ledger_id long").text(folder, wholetext=True)
            .select("ledger_id", F.col("value").alias("content")))
