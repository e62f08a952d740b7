"""Team standings as they stood at the end of every month.

Every version of a match file counts from the month it landed in until the
month of the next version. It therefore adds its teams' figures in the first
month and takes them back in the second; standings are running sums of these
changes. A month's new changes are all it takes to bring them up to date, and
earlier months are never computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.plans.results import distinct_names
from matchlake.session import checkpointed
from matchlake.sources import landing

FIGURES = ["played", "won", "lost", "tied", "runs_for", "runs_against"]


def standings_changes(landings: DataFrame) -> DataFrame:
    """Signed changes (month, season, team and the figures) of all landed
    versions, added up by month, season and team."""
    dated = landings.withColumn("month", F.trunc("modified_at", "month"))
    following = F.lead("month").over(Window.partitionBy("file_name").orderBy("month"))
    # Few names land in several months; only these are looked up.
    replaced = checkpointed(dated.select("file_name", "month").distinct()
                            .withColumn("until", following).where("until IS NOT NULL"))
    versions = landing.chosen_versions(dated, "month").join(replaced, ["file_name", "month"], "left")
    docs = landing.parse_and_classify(versions).where("reason IS NULL")

    runs = lambda keep: F.aggregate(F.filter("flat", keep), F.lit(0).cast("long"),
                                    lambda total, x: total + x["d"]["runs"]["total"])
    teams = docs.select(
        "month", "until", F.col("doc.info.season").alias("season"),
        F.col("doc.info.outcome.winner").alias("winner"),
        F.col("doc.info.outcome.result").alias("result"),
        F.explode(F.transform(distinct_names("doc.info.teams"), lambda team: F.struct(
            team.alias("team"), runs(lambda x: x["team"] == team).alias("runs_for"),
            runs(lambda x: x["team"] != team).alias("runs_against")))).alias("t"))
    one = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    figures = {"played": F.lit(1).cast("long"), "won": one(F.col("winner") == F.col("t.team")),
               "lost": one(F.col("winner") != F.col("t.team")),
               "tied": one(F.col("winner").isNull() & (F.col("result") == "tie")),
               "runs_for": F.col("t.runs_for"), "runs_against": F.col("t.runs_against")}
    change = lambda month, sign: F.struct(month.alias("month"), *[
        (sign * value).alias(name) for name, value in figures.items()])
    return (teams.select("season", "t.team", F.explode(F.array(
        change(F.col("month"), 1), change(F.col("until"), -1))).alias("c"))
        .select("season", "team", "c.*").where("month IS NOT NULL")
        .groupBy("month", "season", "team").agg(*[F.sum(c).alias(c) for c in FIGURES]))


def standings_history(changes: DataFrame, months: DataFrame) -> DataFrame:
    """Standings at the end of each of the ``months`` (month): one row per
    season and team that has played by then."""
    own = Window.partitionBy("season", "team").orderBy("month")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = months.agg(F.array_sort(F.collect_set("month"))).scalar()  # one date a month
    standing = changes.select("season", "team", "month", F.lead("month").over(own).alias("until"),
                              *[F.sum(c).over(so_far).alias(c) for c in FIGURES])
    return (standing.where("played > 0").withColumn("every", every).withColumn("month", F.explode(F.filter(
        "every", lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))))
        .select("month", "season", "team", "played", "won", "lost", "tied",
                (F.col("played") - F.col("won") - F.col("lost") - F.col("tied")).alias("no_decision"),
                "runs_for", "runs_against"))
