"""The processed-files ledger and what it says about landed files.

Entries are file names, written either in full (``123.json``) or as bare
stems (``123``). A landed name counts as processed when it, or its text
before '.json', equals an entry. Each entry ``e`` therefore stands for the
names ``e`` and ``e.json``; expanding the ledger that way turns the check
into one equi anti-join, which Spark can plan as a broadcast (small ledger,
decided at run time by adaptive execution) or as a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.ranking import global_positions
from matchlake.sources.landing import file_id, is_match_file

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def entry_file_name():
    """An entry of ASCII digits only stands for '<digits>.json'."""
    e = F.col("file_name")
    return F.when(e.rlike(r"^[0-9]+\z"), F.concat(e, F.lit(".json"))).otherwise(e)


def ledger_entries(ledger: DataFrame) -> DataFrame:
    """One clean row per file: first and last processing time (read
    as UTC), entry count."""
    t = F.try_to_timestamp(F.concat("process_time", F.lit("Z")), F.lit(TIME_FORMAT + "X"))
    return (ledger.select(entry_file_name().alias("file_name"), t.alias("t"))
            .groupBy("file_name")
            .agg(F.min("t").alias("first_processed"), F.max("t").alias("last_processed"),
                 F.count(F.lit(1)).alias("entries")))


def processed_names(ledger: DataFrame) -> DataFrame:
    """Every landed name the ledger covers: each entry as written and with
    '.json' appended."""
    e = F.col("file_name")
    return (ledger.select(F.explode(F.array(e, F.concat(e, F.lit(".json")))).alias("file_name"))
            .where(F.col("file_name").isNotNull())
            .distinct())


def unprocessed(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows of ``landed`` (keyed by file_name) not covered by the ledger."""
    return landed.join(processed_names(ledger), "file_name", "left_anti")


def pending_files(landings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed match files still awaiting ingest, in processing order:
    ascending file id, then names without a file id by name."""
    names = (landings.where(is_match_file("file_name"))
             .groupBy("file_name")
             .agg(F.max("modified_at").alias("modified_at"),
                  F.count(F.lit(1)).alias("landings")))
    pending = unprocessed(names, ledger).withColumn("file_id", file_id("file_name"))
    ranked = global_positions(pending, [F.col("file_id").asc_nulls_last(),
                                        F.col("file_name").asc()])
    return ranked.select("file_name", "file_id", "modified_at", "landings", "position")


def changed_after_processing(landings: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledgered files that landed again, or changed, after being processed."""
    entries = ledger_entries(ledger).select("file_name", "last_processed")
    per_name = (landings.groupBy("file_name")
                .agg(F.count_distinct(F.sha2("content", 256)).alias("versions"),
                     F.max("modified_at").alias("latest_modified_at")))
    return (per_name.join(entries, "file_name")
            .where(F.col("latest_modified_at") > F.col("last_processed"))
            .select("file_name", "versions", "latest_modified_at", "last_processed"))
