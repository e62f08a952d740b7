"""Sinks: report tables with continuing ids, catalog tables, per-match CSV
exports, table snapshots and JDBC.

Writes go through Spark's committers: a task retried after an executor loss
rewrites its own output, and a job's files appear only when it commits. New
per-match exports in a mounted folder are the exception: each appears, whole,
as soon as a task has written it.
"""

from __future__ import annotations

import csv
import io
import os
import shutil
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.leaders import with_surrogate_ids
from matchlake.session import checkpointed, held_by_all


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_with_ids(spark: SparkSession, rows: DataFrame, path: str, id_col: str,
                    order: list[str]) -> DataFrame:
    """Append report rows to the table at ``path`` (created when absent), with
    surrogate ids continuing after the table's largest id. Returns the rows
    of this run as stored."""
    existing = read_if_exists(spark, path)
    start = 0
    if existing is not None:
        start = existing.agg(F.max(id_col)).first()[0] or 0
    out = with_surrogate_ids(rows, id_col, order, start)
    out = out.select(id_col, *[c for c in rows.columns])
    out.write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col(id_col) > F.lit(start))


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the target namespace if it does not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def replace_table(spark: SparkSession, df: DataFrame, namespace: str, table: str,
                  location: str, column_types: dict[str, str]) -> str:
    """Drop and recreate ``namespace.table`` at ``location`` with the given
    column types (e.g. VARCHAR widths, enforced on write), then insert all
    rows of ``df``. Table names map '.', '-' and ' ' to '_'."""
    safe = table.replace(".", "_").replace("-", "_").replace(" ", "_")
    ensure_namespace(spark, namespace, location)
    name = f"`{namespace}`.`{safe}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(f"`{c}` {column_types.get(c, 'STRING')}" for c in df.columns)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet "
              f"LOCATION '{location}/{safe}-{uuid.uuid4().hex[:8]}'")
    df.write.insertInto(f"{namespace}.{safe}", overwrite=True)
    return f"{namespace}.{safe}"


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict,
               column_types: dict[str, str], partitions: int = 8) -> None:
    """Replace a table in an external relational database. Column types are
    given as DDL (text widths); parallelism is capped so the database sees
    at most ``partitions`` concurrent batched writers."""
    ddl = ", ".join(f"{c} {column_types.get(c, 'VARCHAR(255)')}" for c in df.columns)
    (df.coalesce(partitions).write.mode("overwrite")
     .option("createTableColumnTypes", ddl)
     .option("batchsize", 10000)
     .jdbc(url, table, properties=properties))


# CSV options for exports: quotes doubled (not backslash-escaped), NULL and ''
# both written as an empty field, no white space trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _mounted_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of the mounted file system, or None if it is elsewhere."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = at.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(at).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _new_files(folder: str, key: str, names: list[str]
               ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes lines sorted by key as one file for each key that has no folder
    yet; gives back all other keys."""
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        left = []
        for value, lines in groupby(rows, lambda row: row[0]):
            final = f"{folder}/{key}={value}"
            if value is None or os.path.exists(final):
                left.append(value)
                continue
            own = f"{folder}/.{uuid.uuid4().hex}"  # readers skip names with a dot in front
            os.mkdir(own)
            with open(f"{own}/part-0.csv", "wb") as f:
                f.write(header.getvalue().encode())
                f.writelines(line + b"\n" for _, line in lines)
            try:
                os.rename(own, final)
            except OSError:
                if not os.path.exists(final):
                    raise
                shutil.rmtree(own)  # another attempt of this task was faster
                left.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64())], [key])
    return write


def export_csv_per_key(df: DataFrame, path: str, key: str, order: str) -> None:
    """Write one header-led CSV file per ``key`` value (a whole number; folder
    ``key=<v>``), rows in ``order``. All rows of a key go to one task, so each
    folder holds exactly one file; re-exporting a key replaces only that key's
    file.

    In a mounted folder Spark's writer starts a process for the permissions of
    every file and moves all folders one after the other. Tasks therefore write
    new keys there themselves, and only keys exported before are left to it."""
    data_cols = [c for c in df.columns if c not in (key, order)]
    folder = _mounted_folder(df.sparkSession, path)
    if folder:
        os.makedirs(folder, exist_ok=True)
        line = F.to_csv(F.struct(*data_cols), CSV_WRITE_OPTIONS).cast("binary")
        left = checkpointed(df.repartition(key).sortWithinPartitions(key, order)
                            .select(F.col(key).cast("long"), line.alias("line"))
                            .mapInArrow(_new_files(folder, key, data_cols), f"`{key}` long"))
        if left.isEmpty():
            return
        again = held_by_all(left.withColumnRenamed(key, "_again"))
        df = df.join(again, F.col(key).eqNullSafe(F.col("_again")), "left_semi")
    (df.repartition(key)
     .sortWithinPartitions(key, order)
     .select(key, *data_cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**CSV_WRITE_OPTIONS)
     .partitionBy(key)
     .csv(path))


def publish_snapshot(spark: SparkSession, df: DataFrame, root: str, table: str | None = None
                     ) -> str:
    """Write ``df`` as a fresh snapshot folder under ``root`` (never the
    folder being read) and, when a catalog ``table`` is given, switch that
    table to it in one metadata operation. Returns the snapshot path."""
    path = f"{root.rstrip('/')}/snapshot-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if table:
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {table}")
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return path


def write_clustered(df: DataFrame, path: str, key: str, row_group_bytes: int = 16 << 20) -> None:
    """Store ``df`` for reads of single ``key`` values: rows in the order of the
    key, in small row groups with statistics and Bloom filters. A filter on the
    key then reads the row groups that hold it and skips all others."""
    (df.repartitionByRange(key).sortWithinPartitions(key)
     .write.option("parquet.block.size", row_group_bytes)
     .option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path))
