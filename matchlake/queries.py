"""Named jobs over a data folder.

Each function takes a session and the folder holding the stored tables
(``match_files``, ``ingest_ledger``, ``delivery_rows``, ``csv_lines``,
``season_report`` as Parquet) and returns the job's result as a DataFrame.
Jobs that write (report tables, exports, snapshots) write under the
session's shared folder (``spark.checkpoint.dir``) and return what they
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import flatten
from matchlake.plans import (audit, combined, forecast, par_scores,
                             scorecards, standings, store_repair)
from matchlake.schemas import FULL_LAYOUT
from matchlake.session import few_lookup_tasks, fresh_dir, held_by_all
from matchlake.sources import csv_text, landing, ledger, ledger_files, tables, writers


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.usable_documents(tables.landings(spark, data_dir))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.delivery_rows(spark, data_dir)


# -- landed match documents --------------------------------------------------

def rejected_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of landed files that cannot be ingested."""
    return landing.rejected_files(tables.landings(spark, data_dir))


def file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated landings per file name and the version that counts."""
    return landing.file_versions(tables.landings(spark, data_dir))


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that landed documents hold, with types and counts."""
    return audit.document_field_census(tables.landings(spark, data_dir))


def match_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and runs of every match in its document, export and store."""
    return audit.match_reconciliation(tables.landings(spark, data_dir),
                                      tables.csv_lines(spark, data_dir), _rows(spark, data_dir))


def deliveries_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """28-column full delivery layout of every usable file."""
    lands = tables.landings(spark, data_dir)
    return flatten.deliveries_full(landing.usable_documents(lands))


def deliveries_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """21-column basic delivery layout of every usable file."""
    return flatten.deliveries_basic(_docs(spark, data_dir))


def deliveries_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """27-column reported delivery layout of every usable file."""
    return flatten.deliveries_reported(_docs(spark, data_dir))


def match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, gap-filled header row per usable file."""
    lands = tables.landings(spark, data_dir)
    return flatten.match_headers(landing.usable_documents(lands))


def delivery_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed deliveries with the document's own positions."""
    return flatten.delivery_facts(_docs(spark, data_dir))


def wicket_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per dismissal with bowler credit."""
    return flatten.wicket_details(_docs(spark, data_dir))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, wickets, deliveries, legal balls and extras of every innings."""
    return scorecards.innings_totals(_docs(spark, data_dir))


def batting_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting card of every innings: runs, balls, boundaries, how out."""
    return scorecards.batting_scorecard(_docs(spark, data_dir))


def batter_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and batter: innings, not-outs, runs, best, fifties, hundreds."""
    return scorecards.batter_milestones(_docs(spark, data_dir))


def bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bowling figures per bowler and innings, with maidens."""
    return scorecards.bowling_figures(_docs(spark, data_dir))


def bowling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bowler's spells per innings with their figures."""
    return scorecards.bowling_spells(_docs(spark, data_dir))


def over_by_over_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and dismissals per over with the running innings total."""
    return scorecards.over_by_over_runs(_docs(spark, data_dir))


def innings_total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every over, a forecast of the total the innings will reach."""
    return forecast.innings_total_forecast(_docs(spark, data_dir))


def runs_still_to_come(spark: SparkSession, data_dir: str) -> DataFrame:
    """Par scores: runs a first innings still brings, by overs gone and wickets
    lost."""
    return par_scores.runs_still_to_come(_docs(spark, data_dir))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and deliveries of each partnership, split at every dismissal."""
    return scorecards.partnerships(_docs(spark, data_dir))


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running innings total, wickets and legal balls after every delivery."""
    return scorecards.running_score(_docs(spark, data_dir))


def fielder_dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catches, run-outs and stumpings per fielder."""
    return scorecards.fielder_dismissals(_docs(spark, data_dir))


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality findings, written beside the delivery table."""
    found = scorecards.delivery_anomalies(_docs(spark, data_dir))
    path = fresh_dir(spark, "delivery_anomalies")
    found.write.parquet(path)
    return spark.read.parquet(path)


def approx_innings_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of innings totals per match type."""
    return scorecards.approx_innings_quantiles(_docs(spark, data_dir))


def standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team standings as they stood at the end of every month."""
    landed = tables.landings(spark, data_dir)
    return standings.standings_history(standings.standings_changes(landed),
                                       landed.select(F.trunc("modified_at", "month").alias("month")))


def export_match_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV file per match and return the lines the files hold."""
    path = fresh_dir(spark, "match_csvs")
    writers.export_csv_per_key(deliveries_full(spark, data_dir), path, "file_id", "delivery_seq")
    return read_match_csvs(spark, path)


def read_match_csvs(spark: SparkSession, path: str) -> DataFrame:
    """Read exported per-match CSV files back: one row per data record with
    file_id, line_no (2 for the first data record) and the 28 fields as text.
    Records, not physical lines: a quoted field may hold a line break."""
    with few_lookup_tasks(spark):
        texts = spark.read.text(path, wholetext=True)
    files = (texts
             .select(F.regexp_extract(F.col("_metadata.file_path"), r"file_id=(-?[0-9]+)", 1)
                     .cast("long").alias("file_id"),
                     F.posexplode(csv_text.split_records("value")).alias("pos", "line")))
    lines = files.where((F.col("pos") > 0) & (F.col("line") != ""))
    fields = csv_text.split_fields("line")
    return lines.select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"),
                        *[fields[i].alias(c) for i, c in enumerate(FULL_LAYOUT)])


# -- ledger -------------------------------------------------------------------

def ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per ledgered file, full names and bare stems alike."""
    return ledger.ledger_entries(tables.ledger(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed match files still awaiting ingest, in processing order."""
    return ledger.pending_files(tables.landings(spark, data_dir), tables.ledger(spark, data_dir))


def ledger_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the files just finished to the ledger files and read these back."""
    folder = fresh_dir(spark, "ledger_files")
    ledger_files.write_ledger_files(ledger_files.with_finished(
        tables.ledger_files(spark, data_dir), tables.finished_files(spark, data_dir)), folder)
    return ledger_files.ledger_file_entries(ledger_files.read_ledger_files(spark, folder))


def changed_after_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledgered files that landed again or changed after being processed."""
    return ledger.changed_after_processing(tables.landings(spark, data_dir),
                                           tables.ledger(spark, data_dir))


# -- CSV text -----------------------------------------------------------------

def combined_data_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV data line the combined reload refuses, with the reason."""
    return csv_text.combined_data_rejects(tables.csv_lines(spark, data_dir))


def combined_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV lines of all three layouts combined by column name."""
    return csv_text.combined_by_name(tables.csv_lines(spark, data_dir))


def csv_file_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: layout, data lines, accepted and rejected counts, seasons."""
    return csv_text.csv_file_census(tables.csv_lines(spark, data_dir))


def load_combined_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the combined table from all CSV lines: rejects are reported,
    the namespace is created if absent and the table dropped and recreated
    with text columns (season limited to 10 characters)."""
    from matchlake.jobs.refresh import reload_combined
    name = reload_combined(spark, tables.csv_lines(spark, data_dir), fresh_dir(spark, "warehouse"))
    return spark.table(name)


def combined_data_to_jdbc(spark: SparkSession, data_dir: str, url: str,
                          table: str = "combined_data",
                          properties: dict | None = None) -> DataFrame:
    """Replace the combined delivery table in an external database reached
    through ``url`` (its JDBC driver must be on the classpath), all columns
    text with the stored widths. Returns the rows written."""
    from matchlake.jobs.refresh import replace_combined_jdbc
    return replace_combined_jdbc(tables.csv_lines(spark, data_dir), url, table, properties)


# -- combined delivery table -------------------------------------------------

def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal match report, appended to the match report table."""
    report = combined.match_summary(_rows(spark, data_dir))
    return writers.append_with_ids(spark, report, fresh_dir(spark, "match_summary"),
                                   "match_id", ["match_number"])


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal player report, appended to the player report table."""
    report = combined.player_stats(_rows(spark, data_dir))
    return writers.append_with_ids(spark, report, fresh_dir(spark, "player_stats"),
                                   "player_id", ["player_name"])


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal season report with surrogate ids."""
    report = combined.season_summary(_rows(spark, data_dir))
    return combined.report_with_ids(report, "season_id", ["season"])


def match_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match report per source file with real wicket, six and four counts."""
    return combined.match_summary_corrected(_rows(spark, data_dir))


def player_stats_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player report with match counts, credited wickets and leaders."""
    return combined.player_stats_corrected(_rows(spark, data_dir))


def season_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season report with the season's own venue, run and wicket leaders."""
    return combined.season_summary_corrected(_rows(spark, data_dir))


def typed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined table with numeric columns typed, unreadable numbers NULL."""
    return combined.typed_deliveries(_rows(spark, data_dir))


def match_deliveries_lookup(spark: SparkSession, data_dir: str,
                            source_file: str | None = None) -> DataFrame:
    """Deliveries of one match file; without a name, of the first stored file
    in name order."""
    rows = _rows(spark, data_dir)
    if source_file is None:
        source_file = rows.agg(F.min("source_file")).first()[0] or ""
    return combined.match_deliveries_lookup(rows, source_file)


def match_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match numbers shared by several source files."""
    return combined.match_number_collisions(_rows(spark, data_dir))


def batter_vs_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head record of every batter against every bowler."""
    return combined.batter_vs_bowler(_rows(spark, data_dir))


def career_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting record per player."""
    return combined.career_batting(_rows(spark, data_dir))


def season_top_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest run scorers of each season."""
    return combined.season_top_batters(_rows(spark, data_dir))


def season_top_bowlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten leading wicket takers of each season (bowler-credited dismissals)."""
    return combined.season_top_bowlers(_rows(spark, data_dir))


def extras_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extras conceded per season, split by kind."""
    return combined.extras_by_season(_rows(spark, data_dir))


def dismissal_kinds_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dismissals per season and kind."""
    return combined.dismissal_kinds_by_season(_rows(spark, data_dir))


def bowler_economy_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legal balls, runs conceded and economy rate per season and bowler."""
    return combined.bowler_economy_by_season(_rows(spark, data_dir))


def approx_matches_per_batter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct matches per batter."""
    return combined.approx_matches_per_batter(_rows(spark, data_dir))


def approx_players_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct batters, bowlers and players per season."""
    return combined.approx_players_by_season(_rows(spark, data_dir))


def approx_top_run_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heaviest run scorers found in one pass."""
    return combined.approx_top_run_scorers(_rows(spark, data_dir))


def player_stats_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal player report with names compared without case and accents."""
    report = combined.player_stats_collated(_rows(spark, data_dir))
    return writers.append_with_ids(spark, report, fresh_dir(spark, "player_stats"),
                                   "player_id", ["player_name"])


def single_match_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the combined table clustered by match and fetch its last match,
    which reads a small share of the stored rows."""
    path = fresh_dir(spark, "deliveries_by_match")
    writers.write_clustered(_rows(spark, data_dir), path, "source_file")
    stored = spark.read.parquet(path)
    return combined.match_deliveries_lookup(stored, stored.agg(F.max("source_file")).first()[0] or "")


def delivery_store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined table without repeated rows and with one spelling for each
    player, written as a new snapshot."""
    path = writers.publish_snapshot(spark, store_repair.repaired_deliveries(_rows(spark, data_dir)),
                                    fresh_dir(spark, "delivery_rows"))
    return spark.read.parquet(path)


# -- incremental ingest --------------------------------------------------------

def _ingest_job(spark: SparkSession, data_dir: str, layout: str, commits: int = 1):
    from matchlake.jobs.ingest import IngestJob
    return IngestJob(spark, tables.landings(spark, data_dir), tables.ledger(spark, data_dir),
                     fresh_dir(spark, f"ingest_{layout}"), layout=layout, commits=commits)


def ingest_new_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files not yet in the ledger into the full layout."""
    return _ingest_job(spark, data_dir, "full").run()


def ingest_new_matches_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files not yet in the ledger into the basic layout."""
    return _ingest_job(spark, data_dir, "basic").run()


def ingest_new_matches_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files not yet in the ledger into the reported layout; files enter
    the ledger in four steps, as they complete."""
    return _ingest_job(spark, data_dir, "reported", commits=4).run()


def reread_changed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read processed files that landed again and replace their deliveries."""
    return _ingest_job(spark, data_dir, "full").reread_changed()


# -- season report table -----------------------------------------------------


def _table_name(folder: str) -> str:
    """A catalog table named after a run's folder."""
    return folder.rsplit("/", 1)[-1].replace("-", "_")


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the combined table, then rebuild match, player, season reports."""
    from matchlake.jobs.refresh import refresh_reports
    return refresh_reports(spark, tables.csv_lines(spark, data_dir),
                           tables.season_report(spark, data_dir), fresh_dir(spark, "refresh"))
