"""Report refresh: reload the combined table from the per-match CSV lines,
then rebuild the match, player and season reports from it, in that order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.jobs.season_report import REPORT_COLUMNS, to_table_types
from matchlake.plans import combined
from matchlake.schemas import FULL_LAYOUT
from matchlake.sources import csv_text, writers

COMBINED_COLUMN_TYPES = {c: ("VARCHAR(10)" if c == "season" else "VARCHAR(255)")
                         for c in FULL_LAYOUT}
COMBINED_COLUMN_TYPES.update({"source_file": "STRING", "line_no": "INT"})


def reload_combined(spark: SparkSession, lines: DataFrame, root: str,
                    namespace: str = "matchlake") -> str:
    """Full reload of the combined table: rejects are written beside it, the
    namespace is created if absent and the table dropped and recreated with
    text columns. Returns the table name."""
    csv_text.combined_data_rejects(lines).write.mode("overwrite").parquet(
        f"{root}/combined_data_rejects")
    return writers.replace_table(spark, csv_text.load_combined_data(lines), namespace,
                                 "combined_data", root, COMBINED_COLUMN_TYPES)


def replace_combined_jdbc(lines: DataFrame, url: str, table: str = "combined_data",
                          properties: dict | None = None, writers_cap: int = 8) -> DataFrame:
    """Full reload of the combined table into an external relational
    database: the accepted lines of the full layout, every column text with
    the stored widths (season 10 characters, the rest 255). The table is
    dropped and recreated; at most ``writers_cap`` tasks write at once, each
    in batched inserts. Returns the rows written."""
    rows = csv_text.load_combined_data(lines).drop("line_no")
    types = {c: t for c, t in COMBINED_COLUMN_TYPES.items() if c in rows.columns}
    types["source_file"] = "VARCHAR(255)"
    writers.write_jdbc(rows, url, table, properties or {}, types, partitions=writers_cap)
    return rows


def refresh_reports(spark: SparkSession, lines: DataFrame, season_report: DataFrame,
                    root: str) -> DataFrame:
    """Run the whole refresh; returns one row per step with the rows it wrote."""
    table = reload_combined(spark, lines, root)
    rows = spark.table(table).drop("line_no")
    steps = [("combined_data", spark.table(table).count())]
    match = writers.append_with_ids(spark, combined.match_summary(rows),
                                    f"{root}/match_summary", "match_id", ["match_number"])
    steps.append(("match_summary", match.count()))
    players = writers.append_with_ids(spark, combined.player_stats(rows),
                                      f"{root}/player_stats", "player_id", ["player_name"])
    steps.append(("player_stats", players.count()))
    start = season_report.agg(F.max("season_id")).first()[0] or 0
    season = combined.report_with_ids(combined.season_summary(rows), "season_id", ["season"],
                                      start)
    table_rows = to_table_types(season.select(*REPORT_COLUMNS))
    path = writers.publish_snapshot(spark, to_table_types(season_report).unionByName(table_rows),
                                    f"{root}/season_report")
    steps.append(("season_report", spark.read.parquet(path).count()))
    return spark.createDataFrame(steps, "step string, rows long")
