"""Reading and writing the job's files directly: a landing folder of JSON
match files, a folder of per-match CSV exports, and the processed-files
ledger kept as a CSV file.

Each reader returns the same shape as the corresponding stored table
(``match_files``, ``csv_lines``, ``ingest_ledger``), so every job of the
library runs on files as well as on tables.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.schemas import LEDGER

# Column names of the ledger file, as the original job writes them.
LEDGER_FILE_COLUMNS = ("file name", "process time")


def landing_rows(text_files: DataFrame, folder: str) -> DataFrame:
    """Landing rows from a whole-text file scan of ``folder`` (batch or
    streaming): file name, modification time, size in bytes and the whole text.
    The name of a file in a subfolder starts with the subfolder's."""
    root = re.sub(r"^[a-z]+:/+", "/", folder.rstrip("/"))
    inner = F.regexp_extract("_metadata.file_path", rf"^(?:[a-z0-9]+:)?/*{re.escape(root)}/+(.*/)", 1)
    return text_files.select(
        F.concat(inner, F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"))


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.json`` file of ``folder`` as one landing row (file_name,
    modified_at, size_bytes, content). Each file is read whole by one task;
    the scan is split across files. Spark plans no read for a zero-byte
    file, so such files give no row; the jobs ignore them in any case
    (neither usable nor rejected)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.decode("content", "UTF-8").alias("content"))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.csv`` file of ``folder`` as text lines: file_name, line_no
    (1-based, line 1 the header) and line without its line ending. Lines are
    physical lines, as in the stored line table, so a line cut short inside
    a quoted field stays one line. A final line ending does not start an
    empty line."""
    files = (spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.regexp_replace("value", r"(\r?\n)\z", "").alias("text")))
    return (files.where(F.col("text") != "")
            .select("file_name", F.posexplode(F.split("text", r"\r?\n", -1)).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def read_ledger_file(spark: SparkSession, path: str) -> DataFrame:
    """The ledger CSV file (header ``file name,process time``) as ledger rows
    (file_name, process_time); a missing or zero-byte file is an empty
    ledger."""
    empty = spark.createDataFrame([], LEDGER)
    try:
        raw = (spark.read.option("header", "true").option("escape", '"')
               .schema(f"`{LEDGER_FILE_COLUMNS[0]}` string, `{LEDGER_FILE_COLUMNS[1]}` string")
               .csv(path))
    except AnalysisException:
        return empty
    return raw.select(F.col(f"`{LEDGER_FILE_COLUMNS[0]}`").alias("file_name"),
                      F.col(f"`{LEDGER_FILE_COLUMNS[1]}`").alias("process_time")) \
        .where(F.col("file_name").isNotNull())


def append_ledger_file(entries: DataFrame, path: str) -> None:
    """Append ledger rows (file_name, process_time) to the ledger folder at
    ``path`` as header-led CSV parts; call it only after the data of those
    files has been committed."""
    (entries.select(F.col("file_name").alias(LEDGER_FILE_COLUMNS[0]),
                    F.col("process_time").alias(LEDGER_FILE_COLUMNS[1]))
     .write.mode("append").option("header", "true").option("escape", '"')
     .csv(path))
