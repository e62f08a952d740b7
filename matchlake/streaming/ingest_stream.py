"""Structured Streaming ingest and continuously maintained match figures.

Two streaming shapes are offered.

*Landing folder* (``ingest_stream``): match files land as JSON files in a
folder. The file source reads each path once (a later landing under a known
name is never re-read), ``trigger(availableNow=True)`` processes everything
present and stops, and the checkpoint makes a restart continue with unseen
files only. Each micro-batch is handled in ``foreachBatch``: files named in
the ledger when the stream started are skipped, unusable files go to the
quarantine with their reason, usable ones become reported-layout deliveries,
and ledger entries are written after the deliveries. Every output is the
batch's own partition, replaced on a retry of the same batch, so a restart
after a crash adds no duplicates. With ``archive_dir`` the source moves files
it has finished into the archive (keeping their path) once a later batch has
committed.

*Landing records* (``first_landings_stream`` and the figure streams): the
landing table itself arrives as a stream of records in modification-time
order. The first landing of each name is taken (ties by the smallest text);
the names taken so far are kept as a durable table, so each batch is one
aggregate plus one anti-join. The taken first versions feed stateful
streaming aggregations whose state is one row per season, team or batter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.jobs.ingest import process_time
from matchlake.operators import flatten
from matchlake.plans import results, scorecards
from matchlake.schemas import LANDING
from matchlake.session import few_lookup_tasks
from matchlake.sources import files, landing, ledger, writers

# Files are considered whatever their age: landings can carry modification
# times from long ago (late arrivals).
_MAX_FILE_AGE = "36500d"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def landing_folder_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None,
                          archive_dir: str | None = None,
                          bytes_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed ``*.json`` files, those in subfolders
    included: file_name, modified_at, size_bytes, content (one row per file).
    A micro-batch can be limited by files or by bytes, not by both; a limit in
    bytes suits folders of many small files."""
    reader = (spark.readStream.format("text")
              .option("wholetext", "true")
              .option("pathGlobFilter", "*.json")
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", _MAX_FILE_AGE))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return files.landing_rows(reader.load(folder), folder)


def ingest_stream(spark: SparkSession, folder: str, store: str, checkpoint: str,
                  base_ledger: DataFrame, archive_dir: str | None = None,
                  files_per_batch: int | None = None,
                  bytes_per_batch: int | None = None) -> None:
    """Process every landed file not yet seen, then stop (see module doc).

    Outputs under ``store``: ``deliveries``, ``quarantine`` and ``ledger``,
    each partitioned by micro-batch id.
    """
    store = store.rstrip("/")
    known = ledger.processed_names(base_ledger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = landing.parse_and_classify(
            batch.join(known, "file_name", "left_anti").withColumn("landings", F.lit(1)))
        versions = versions.persist()
        try:
            _write_batch(versions.where(F.col("reason").isNotNull())
                         .select("file_name", "modified_at", "reason"),
                         f"{store}/quarantine", batch_id)
            usable = versions.where(F.col("reason").isNull())
            _write_batch(flatten.deliveries_reported(usable), f"{store}/deliveries", batch_id)
            _write_batch(usable.select("file_name", process_time().alias("process_time")),
                         f"{store}/ledger", batch_id)
        finally:
            versions.unpersist()

    with few_lookup_tasks(spark):
        query = (landing_folder_stream(spark, folder, files_per_batch, archive_dir, bytes_per_batch)
                 .writeStream.foreachBatch(handle)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()


def stored(spark: SparkSession, store: str, part: str) -> DataFrame | None:
    df = writers.read_if_exists(spark, f"{store.rstrip('/')}/{part}")
    return None if df is None else df.drop("batch")


def stored_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """All deliveries that ingest runs have stored; none before the first."""
    found = stored(spark, store, "deliveries")
    if found is not None:
        return found
    nothing = landing.parse_and_classify(spark.createDataFrame([], LANDING))
    return flatten.deliveries_reported(nothing)


# -- landing records ---------------------------------------------------------

def landing_record_stream(spark: SparkSession, folder: str,
                          files_per_batch: int | None = 1) -> DataFrame:
    """Streaming DataFrame of landing records stored as Parquet files."""
    reader = spark.readStream.schema(LANDING).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def first_landings_stream(spark: SparkSession, records: str, store: str, checkpoint: str,
                          files_per_batch: int | None = 1) -> None:
    """Take each file name once, at its first landing; count later landings.

    Outputs under ``store``: ``taken`` (file_name, modified_at, size_bytes,
    content of the first landing) and ``landings`` (per batch and name, the
    number of landings seen), both partitioned by micro-batch id.
    """
    store = store.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_name = (batch.groupBy("file_name")
                    .agg(F.min(F.struct("modified_at", "content", "size_bytes")).alias("v"),
                         F.count(F.lit(1)).alias("n"))).persist()
        try:
            _write_batch(per_name.select("file_name", "n"), f"{store}/landings", batch_id)
            seen = writers.read_if_exists(spark, f"{store}/taken")
            fresh = per_name
            if seen is not None:
                earlier = seen.where(F.col("batch") != batch_id).select("file_name")
                fresh = per_name.join(earlier, "file_name", "left_anti")
            _write_batch(fresh.select("file_name", "v.modified_at", "v.size_bytes", "v.content"),
                         f"{store}/taken", batch_id)
        finally:
            per_name.unpersist()

    query = (landing_record_stream(spark, records, files_per_batch)
             .writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def first_landings(spark: SparkSession, store: str) -> DataFrame:
    """Final state: one row per file name with its first landing and the
    number of later landings dropped."""
    taken = stored(spark, store, "taken")
    counts = stored(spark, store, "landings").groupBy("file_name").agg(
        F.sum("n").alias("total"))
    return (taken.join(counts, "file_name")
            .select("file_name", "modified_at", "size_bytes",
                    (F.col("total") - 1).cast("long").alias("repeats")))


def taken_stream(spark: SparkSession, store: str) -> DataFrame:
    """Streaming DataFrame of the taken first versions, classified."""
    taken = (spark.readStream.schema(
        "file_name string, modified_at timestamp, size_bytes long, content string, batch int")
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(f"{store.rstrip('/')}/taken"))
    return landing.parse_and_classify(taken.drop("batch").withColumn("landings", F.lit(1)))


def _run_to_table(stream: DataFrame, out: str, checkpoint: str, mode: str) -> None:
    """Run ``stream`` until everything available is processed. ``append``
    adds each batch's rows as its own partition; ``complete`` replaces the
    table with the aggregate's full state after every batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            batch.write.mode("overwrite").parquet(out)
        else:
            _write_batch(batch, out, batch_id)

    query = (stream.writeStream.outputMode(mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _usable(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def stream_rejects(spark: SparkSession, store: str, out: str, checkpoint: str) -> None:
    """Quarantine every taken first version that cannot be ingested."""
    rejects = (taken_stream(spark, store).where(F.col("reason").isNotNull())
               .select("file_name", "modified_at", "reason"))
    _run_to_table(rejects, out, checkpoint, "append")


def stream_live_scores(spark: SparkSession, store: str, out: str, checkpoint: str) -> None:
    """Innings scores of taken usable files (final once a file is taken)."""
    scores = scorecards.innings_totals_by_document(_usable(taken_stream(spark, store))).select(
        "file_id", "innings_no", "team", "runs", "wickets", "legal_balls")
    _run_to_table(scores, out, checkpoint, "append")


def stream_season_totals(spark: SparkSession, store: str, out: str, checkpoint: str) -> None:
    """Per-season matches, deliveries, runs, dismissals, sixes and fours."""
    docs = _usable(taken_stream(spark, store))
    per_file = docs.select(
        F.col("doc.info.season").alias("season"),
        F.col("n_deliveries").cast("long").alias("deliveries"),
        F.aggregate("flat", F.lit(0).cast("long"),
                    lambda a, x: a + F.coalesce(x["d"]["runs"]["total"], F.lit(0))).alias("runs"),
        F.aggregate("flat", F.lit(0).cast("long"),
                    lambda a, x: a + F.when(F.size(F.coalesce(x["d"]["wickets"], F.array())) > 0,
                                            F.size(x["d"]["wickets"]))
                    .when(x["d"]["kind"].isNotNull(), F.lit(1)).otherwise(F.lit(0)))
        .alias("dismissals"),
        F.size(F.filter("flat", lambda x: x["d"]["runs"]["batter"] == 6)).alias("sixes"),
        F.size(F.filter("flat", lambda x: x["d"]["runs"]["batter"] == 4)).alias("fours"))
    totals = per_file.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("deliveries").alias("deliveries"),
        F.sum("runs").alias("runs"), F.sum("dismissals").alias("dismissals"),
        F.sum("sixes").cast("long").alias("sixes"), F.sum("fours").cast("long").alias("fours"))
    _run_to_table(totals, out, checkpoint, "complete")


def stream_team_standings(spark: SparkSession, store: str, out: str, checkpoint: str) -> None:
    """Played, won, lost, tied and no-decision per season and team."""
    m = results.match_rows(_usable(taken_stream(spark, store))).select(
        "season", "winner", "result", F.explode(results.distinct_names("teams")).alias("team"))
    won = (F.col("winner") == F.col("team")).cast("long")
    lost = (F.col("winner").isNotNull() & (F.col("winner") != F.col("team"))).cast("long")
    tied = (F.col("winner").isNull() & (F.col("result") == "tie")).cast("long")
    s = m.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"), F.sum(F.coalesce(won, F.lit(0))).alias("won"),
        F.sum(F.coalesce(lost, F.lit(0))).alias("lost"),
        F.sum(F.coalesce(tied, F.lit(0))).alias("tied"))
    _run_to_table(s, out, checkpoint, "complete")


def stream_player_runs(spark: SparkSession, store: str, out: str, checkpoint: str) -> None:
    """Running career runs, balls faced and matches per batter."""
    per_file = scorecards.batter_runs_by_document(_usable(taken_stream(spark, store)))
    s = per_file.groupBy("batter").agg(
        F.sum("runs").cast("long").alias("runs"), F.sum("balls").cast("long").alias("balls"),
        F.count(F.lit(1)).alias("matches"))
    _run_to_table(s, out, checkpoint, "complete")
