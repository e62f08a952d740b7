"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and CSV parsing that does not prune columns (so that a line with
# the wrong field count is always detected, whatever is selected).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matchlake",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint directory.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. Only
    when nothing is configured (a local run or a test) a private temporary
    folder is created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return str(configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="matchlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def few_lookup_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this context, folders of many files are looked up by a few tasks;
    Spark otherwise starts one for each file or subfolder."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, for
    a result that several branches of a plan read: each branch then scans
    the stored rows instead of recomputing (and reshuffling) them, and a
    lost executor costs a re-read, not a recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` computed once, like ``checkpointed``, for many rows made by few
    tasks: they are stored as compressed columns, which later reads divide by
    size and take only in part, not as one block for each task that wrote."""
    path = fresh_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few short values that every executor can hold (some 50 MB).
SHORT_ROWS = 500_000


def held_by_all(rows: DataFrame, most: int = SHORT_ROWS) -> DataFrame:
    """Narrow ``rows`` to join with whole documents: up to ``most`` of them are
    sent to every executor, so that the documents stay where they are. More
    are joined by a shuffle of both sides."""
    return F.broadcast(rows) if rows.count() <= most else rows
