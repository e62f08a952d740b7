"""Reading the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``data_dir``; pruning and filter pushdown
    reach the Parquet reader because the plan stays declarative."""
    return spark.read.parquet(table_path(data_dir, name))


def landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed match files: file_name, modified_at, size_bytes, content."""
    return read_table(spark, data_dir, "match_files")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed-files ledger: file_name, process_time."""
    return read_table(spark, data_dir, "ingest_ledger")


def delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined all-text delivery store (source_file plus 28 columns)."""
    return read_table(spark, data_dir, "delivery_rows")


# At most this many partitions per input split when spreading, so that a
# medium input on a large cluster is not cut into thousands of tiny tasks.
SPREAD_FACTOR = 8


def spread(df: DataFrame, *keys: str, source: DataFrame | None = None) -> DataFrame:
    """``df`` spread over more partitions when its scan yields fewer splits
    than the cluster has cores, for CPU-heavy row-local work (text
    splitting) that comes before any shuffle. A large input already scans as
    many splits and is returned as it is; a smaller one is redistributed
    over at most as many partitions as the cores, and at most
    ``SPREAD_FACTOR`` per split it scans as; by ``keys`` if there are any.
    ``source`` is the scan whose splits count, ``df`` itself by default."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    current = (df if source is None else source).rdd.getNumPartitions()
    wanted = min(cores, current * SPREAD_FACTOR)
    return df.repartition(wanted, *keys) if wanted > current else df


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of per-match CSV exports: file_name, line_no, line; spread
    over the cluster's cores (see ``spread``) because every job splits each
    line into fields first."""
    return spread(read_table(spark, data_dir, "csv_lines"))


def season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored season report table."""
    return read_table(spark, data_dir, "season_report")


def read_database_table(spark: SparkSession, url: str, table: str,
                        properties: dict | None = None, column: str | None = None,
                        lower: int | None = None, upper: int | None = None,
                        partitions: int | None = None) -> DataFrame:
    """Scan a table of an external relational database in full (its JDBC
    driver must be on the classpath). With a numeric ``column`` and its
    bounds, the scan is split into ``partitions`` parallel range queries;
    without one it is a single query."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions or spark.sparkContext.defaultParallelism,
                           properties=properties or {})


def ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger files of all landing folders: ledger_id, content."""
    return read_table(spark, data_dir, "ledger_files")


def finished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match files the latest run finished: ledger_id, file_name, finished_at."""
    return read_table(spark, data_dir, "finished_files")
