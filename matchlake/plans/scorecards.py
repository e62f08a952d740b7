"""Per-innings scorecards from usable match documents.

Every figure here is per match (file) and innings. Grouping and windows are
keyed by file name first, so figures of one match need one shuffle at most, and
none if the documents came by file name. Dismissals
come from the per-delivery dismissal array (wickets entries, or the
delivery's own kind key), so no join between deliveries and wickets is
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import NOT_BOWLER_KINDS, NOT_OUT_KINDS
from matchlake.operators.flatten import delivery_events, wicket_details


def count_dismissals(exclude_kinds: list[str]):
    """Per delivery: dismissals whose kind is not one of ``exclude_kinds``."""
    return F.size(F.filter("dis", lambda w: ~F.coalesce(w["kind"].isin(*exclude_kinds),
                                                        F.lit(False))))


def innings_totals(docs: DataFrame, *keep: str) -> DataFrame:
    """Score of every innings: runs, wickets, deliveries, legal balls, extras
    (``keep``: per-document columns of ``docs`` carried into each row)."""
    ev = delivery_events(docs, *keep)
    return (ev.groupBy("file_name", "file_id", "innings_no", *keep)
            .agg(F.first("team").alias("team"),
                 F.sum("runs_total").alias("runs"),
                 F.sum(count_dismissals(NOT_OUT_KINDS)).alias("wickets"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.count_if("legal").alias("legal_balls"),
                 F.sum("extras_sum").alias("extras"))
            .select("file_id", "innings_no", *keep, "team",
                    F.col("runs").cast("long"), F.col("wickets").cast("long"),
                    F.col("deliveries").cast("long"), F.col("legal_balls").cast("long"),
                    F.col("extras").cast("long")))


def batting_scorecard(docs: DataFrame, *keep: str) -> DataFrame:
    """Batting card of every innings: runs, balls, boundaries, how out
    (``keep``: per-document columns of ``docs`` carried into each row)."""
    ev = delivery_events(docs, *keep)
    # Each delivery gives one entry for the ball faced and one per player
    # dismissed on it, exploded in a single pass over the deliveries.
    entry_type = ("struct<player:string,rb:int,counts_ball:boolean,"
                  "out_at:struct<seq:int,no:int>,"
                  "out:struct<kind:string,fielders:array<string>>>")
    faced = F.struct(F.col("batter").alias("player"), F.col("runs_batter").alias("rb"),
                     (~F.col("has_wides")).alias("counts_ball"),
                     F.lit(None).cast("struct<seq:int,no:int>").alias("out_at"),
                     F.lit(None).cast("struct<kind:string,fielders:array<string>>").alias("out"))
    outs = F.filter(F.transform("dis", lambda w, i: F.struct(
        w["player_out"].alias("player"), F.lit(None).cast("int").alias("rb"),
        F.lit(None).cast("boolean").alias("counts_ball"),
        F.struct(F.col("delivery_seq").alias("seq"), (i + 1).cast("int").alias("no"))
        .alias("out_at"),
        F.struct(w["kind"].alias("kind"),
                 F.coalesce(F.transform(w["fielders"], lambda f: f["name"]),
                            F.array().cast("array<string>")).alias("fielders")).alias("out"))),
        lambda e: e["player"].isNotNull())
    both = (ev.select("file_name", "file_id", "innings_no", *keep,
                      F.explode(F.concat(F.array(faced).cast(f"array<{entry_type}>"),
                                         outs.cast(f"array<{entry_type}>"))).alias("e"))
            .select("file_name", "file_id", "innings_no", *keep, "e.*"))
    card = both.groupBy("file_name", "file_id", "innings_no", *keep, "player").agg(
        F.sum("rb").alias("runs"),
        F.count_if(F.col("counts_ball")).alias("balls"),
        F.count_if(F.col("rb") == 4).alias("fours"),
        F.count_if(F.col("rb") == 6).alias("sixes"),
        F.min_by("out", "out_at").alias("first_out"))
    return card.select(
        "file_id", "innings_no", *keep, "player",
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
        F.col("balls").cast("long"), F.col("fours").cast("long"), F.col("sixes").cast("long"),
        F.col("first_out.kind").alias("how_out"),
        F.coalesce(F.col("first_out.fielders"), F.array().cast("array<string>"))
        .alias("fielders"))


def batter_milestones(docs: DataFrame) -> DataFrame:
    """Per season and batter: innings, not-outs, runs, highest score, fifties
    (50-99) and hundreds (100 or more), from the batting cards.

    An innings is a batting-card row (the player faced a ball or was out).
    The season rides along with each card row, and the final aggregate
    combines map-side before its shuffle.
    """
    card = batting_scorecard(docs.withColumn("season", F.col("doc.info.season")), "season")
    return (card
            .groupBy("season", F.col("player").alias("batter"))
            .agg(F.count(F.lit(1)).alias("innings"),
                 F.count_if(F.col("how_out").isNull()).alias("not_outs"),
                 F.sum("runs").alias("runs"),
                 F.max("runs").alias("highest"),
                 F.count_if((F.col("runs") >= 50) & (F.col("runs") < 100)).alias("fifties"),
                 F.count_if(F.col("runs") >= 100).alias("hundreds"))
            .select("season", "batter",
                    *[F.col(c).cast("long").alias(c) for c in
                      ["innings", "not_outs", "runs", "highest", "fifties", "hundreds"]]))


def bowling_figures(docs: DataFrame) -> DataFrame:
    """Bowling figures per bowler and innings, with maidens."""
    ev = delivery_events(docs).withColumn(
        "conceded", F.col("runs_batter") + F.col("wides") + F.col("noballs"))
    credited = count_dismissals(NOT_BOWLER_KINDS)
    per_over = ev.groupBy("file_name", "file_id", "innings_no", "over_no", "bowler").agg(
        F.count_if("legal").alias("balls"),
        F.sum("conceded").alias("runs_conceded"),
        F.sum(credited).alias("wickets"),
        F.count_if("has_wides").alias("wides"),
        F.count_if("has_noballs").alias("noballs"))
    bowlers_in_over = F.count(F.lit(1)).over(
        Window.partitionBy("file_name", "file_id", "innings_no", "over_no"))
    maiden = ((bowlers_in_over == 1) & (F.col("balls") >= 6) & (F.col("runs_conceded") == 0))
    return (per_over.withColumn("maiden", maiden)
            .groupBy("file_name", "file_id", "innings_no", "bowler")
            .agg(F.sum("balls").alias("balls"),
                 F.sum("runs_conceded").alias("runs_conceded"),
                 F.sum("wickets").alias("wickets"),
                 F.sum("wides").alias("wides"),
                 F.sum("noballs").alias("noballs"),
                 F.count_if("maiden").alias("maidens"))
            .select("file_id", "innings_no", "bowler",
                    *[F.col(c).cast("long").alias(c) for c in
                      ["balls", "runs_conceded", "wickets", "wides", "noballs", "maidens"]]))


def bowling_spells(docs: DataFrame) -> DataFrame:
    """Spells of every bowler in every innings: runs of the bowler's overs
    in which each next over comes two overs later (same end); a longer gap
    starts a new spell. Per spell: first and last over, overs, legal balls,
    runs conceded (off the bat, wides and no-balls) and credited wickets.

    Overs are the document's own; a bowler who bowled any delivery of an
    over counts that over. The spell window runs per bowler and innings.
    """
    ev = delivery_events(docs).withColumn(
        "conceded", F.col("runs_batter") + F.col("wides") + F.col("noballs"))
    overs = ev.groupBy("file_name", "file_id", "innings_no", "bowler", "over_no").agg(
        F.count_if("legal").alias("balls"),
        F.sum("conceded").alias("runs_conceded"),
        F.sum(count_dismissals(NOT_BOWLER_KINDS)).alias("wickets"))
    by_bowler = Window.partitionBy("file_name", "file_id", "innings_no", "bowler") \
        .orderBy("over_no")
    starts = F.coalesce(F.col("over_no") - F.lag("over_no").over(by_bowler) > 2, F.lit(True))
    upto = by_bowler.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (overs.withColumn("_start", starts.cast("int"))
                .withColumn("spell_no", F.sum("_start").over(upto).cast("int")))
    return (numbered.groupBy("file_name", "file_id", "innings_no", "bowler", "spell_no")
            .agg(F.min("over_no").alias("first_over"), F.max("over_no").alias("last_over"),
                 F.count(F.lit(1)).alias("overs"), F.sum("balls").alias("balls"),
                 F.sum("runs_conceded").alias("runs_conceded"), F.sum("wickets").alias("wickets"))
            .select("file_id", "innings_no", "bowler", "spell_no",
                    F.col("first_over").cast("int"), F.col("last_over").cast("int"),
                    *[F.col(c).cast("long").alias(c) for c in
                      ["overs", "balls", "runs_conceded", "wickets"]]))


def over_by_over_runs(docs: DataFrame) -> DataFrame:
    """Runs and dismissals per over (the document's own overs) with the
    running innings total."""
    ev = delivery_events(docs)
    overs = ev.groupBy("file_name", "file_id", "innings_no", "over_no").agg(
        F.min_by("bowler", "delivery_seq").alias("bowler"),
        F.sum("runs_total").alias("runs"),
        F.sum("n_dis").alias("wickets"),
        F.count(F.lit(1)).alias("deliveries"))
    w = (Window.partitionBy("file_name", "file_id", "innings_no").orderBy("over_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return overs.select(
        "file_id", "innings_no", "over_no", "bowler",
        F.col("runs").cast("long"), F.col("wickets").cast("long"),
        F.col("deliveries").cast("long"),
        F.sum("runs").over(w).cast("long").alias("cumulative_runs"))


def partnerships(docs: DataFrame) -> DataFrame:
    """Runs and deliveries of each partnership, split at every dismissal."""
    ev = delivery_events(docs)
    earlier = (Window.partitionBy("file_name", "file_id", "innings_no").orderBy("delivery_seq")
               .rowsBetween(Window.unboundedPreceding, -1))
    numbered = ev.withColumn(
        "partnership_no", (F.coalesce(F.sum("n_dis").over(earlier), F.lit(0)) + 1).cast("int"))
    return (numbered.groupBy("file_name", "file_id", "innings_no", "partnership_no")
            .agg(F.sum("runs_total").alias("runs"),
                 F.count(F.lit(1)).alias("deliveries"),
                 F.max_by(F.col("n_dis") > 0, "delivery_seq").alias("ended_by_dismissal"))
            .select("file_id", "innings_no", "partnership_no", F.col("runs").cast("long"),
                    F.col("deliveries").cast("long"), "ended_by_dismissal"))


def running_score(docs: DataFrame) -> DataFrame:
    """Running innings total, wickets and legal balls after every delivery."""
    ev = delivery_events(docs)
    order = Window.partitionBy("file_name", "file_id", "innings_no").orderBy("delivery_seq")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ev.select(
        "file_id", "delivery_seq", "innings_no",
        F.row_number().over(order).cast("int").alias("ball_in_innings"),
        F.sum("runs_total").over(upto).cast("long").alias("runs_so_far"),
        F.sum("n_dis").over(upto).cast("long").alias("wickets_so_far"),
        F.sum(F.col("legal").cast("int")).over(upto).cast("long").alias("legal_balls_so_far"))


def fielder_dismissals(docs: DataFrame) -> DataFrame:
    """Catches, run-outs and stumpings per fielder."""
    w = wicket_details(docs).select(
        "file_id", "kind", F.explode(F.array_distinct("fielders")).alias("fielder"))
    return w.groupBy("fielder").agg(
        F.count_if(F.col("kind") == "caught").alias("catches"),
        F.count_if(F.col("kind") == "run out").alias("run_outs"),
        F.count_if(F.col("kind") == "stumped").alias("stumpings"),
        F.count(F.lit(1)).alias("dismissals"),
        F.count_distinct("file_id").alias("matches"))


# Extras kinds a delivery may carry; any other key is flagged as unknown.
KNOWN_EXTRAS = ["wides", "noballs", "legbyes", "byes", "penalty"]


def delivery_anomalies(docs: DataFrame) -> DataFrame:
    """Deliveries whose recorded figures or dismissal records disagree or
    look unusual; one row per delivery and anomaly."""
    ev = delivery_events(docs)
    rep = F.col("extras_reported")
    summed = F.col("extras_sum")
    unknown = F.array_sort(F.filter(F.map_keys(F.coalesce(
        F.col("extras"), F.create_map().cast("map<string,int>"))),
        lambda k: ~k.isin(*KNOWN_EXTRAS)))
    wk = F.col("wickets")
    checks = F.array(
        F.struct(F.lit("extras_mismatch").alias("anomaly"),
                 (rep != summed).alias("hit"),
                 F.concat_ws(" ", F.lit("reported"), F.coalesce(rep.cast("string"), F.lit("null")),
                             F.lit("map_sum"), summed.cast("string")).alias("detail")),
        F.struct(F.lit("total_mismatch").alias("anomaly"),
                 (F.col("runs_total") != F.col("runs_batter") + summed).alias("hit"),
                 F.concat_ws(" ", F.lit("total"), F.col("runs_total").cast("string"),
                             F.lit("batter_plus_extras"),
                             (F.col("runs_batter") + summed).cast("string")).alias("detail")),
        F.struct(F.lit("multiple_wickets").alias("anomaly"),
                 (F.coalesce(F.size(wk), F.lit(0)) > 1).alias("hit"),
                 F.concat(F.lit("wickets "), F.size(wk).cast("string")).alias("detail")),
        F.struct(F.lit("empty_wickets").alias("anomaly"),
                 (wk.isNotNull() & (F.size(wk) == 0)).alias("hit"),
                 F.lit("wickets []").alias("detail")),
        F.struct(F.lit("delivery_level_wicket").alias("anomaly"),
                 (F.col("own_kind").isNotNull() | F.col("own_player_out").isNotNull()).alias("hit"),
                 F.concat_ws(" ", F.coalesce(F.col("own_kind"), F.lit("")),
                             F.coalesce(F.col("own_player_out"), F.lit(""))).alias("detail")),
        F.struct(F.lit("unknown_extra").alias("anomaly"),
                 (F.size(unknown) > 0).alias("hit"),
                 F.array_join(unknown, ",").alias("detail")),
    )
    return (ev.select("file_id", "delivery_seq", F.explode(checks).alias("c"))
            .where(F.coalesce(F.col("c.hit"), F.lit(False)))
            .select("file_id", "delivery_seq", F.col("c.anomaly").alias("anomaly"),
                    F.col("c.detail").alias("detail")))


def approx_innings_quantiles(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of innings totals per
    match type (quantile sketches merge map-side; rank error 1/accuracy)."""
    typed = docs.withColumn("match_type", F.col("doc.info.match_type"))
    j = innings_totals(typed, "match_type").where(F.col("match_type").isNotNull())
    return j.groupBy("match_type").agg(
        F.count(F.lit(1)).alias("innings"),
        F.percentile_approx("runs", [0.5, 0.9, 0.99], accuracy).alias("q")).select(
        "match_type", F.col("innings").cast("long"),
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))


def innings_totals_by_document(docs: DataFrame) -> DataFrame:
    """``innings_totals`` computed inside each document row (no grouping), so
    it also runs as a stateless step of a stream."""
    def one_innings(i):
        dels = F.filter("flat", lambda x: x["innings_no"] == i)
        kept = lambda x: F.size(F.filter(_dismissal_list(x["d"]), lambda w: ~F.coalesce(
            w["kind"].isin(*NOT_OUT_KINDS), F.lit(False))))
        return F.struct(
            i.alias("innings_no"),
            F.get(F.col("doc.innings"), i - 1)["team"].alias("team"),
            F.size(dels).alias("deliveries"),
            F.aggregate(dels, F.lit(0).cast("long"),
                        lambda a, x: a + F.coalesce(x["d"]["runs"]["total"], F.lit(0))).alias("runs"),
            F.aggregate(dels, F.lit(0).cast("long"), lambda a, x: a + kept(x)).alias("wickets"),
            F.size(F.filter(dels, lambda x: ~F.coalesce(
                F.map_contains_key(x["d"]["extras"], F.lit("wides"))
                | F.map_contains_key(x["d"]["extras"], F.lit("noballs")), F.lit(False))))
            .alias("legal_balls"),
            F.aggregate(dels, F.lit(0).cast("long"), lambda a, x: a + F.coalesce(
                F.aggregate(F.map_values(x["d"]["extras"]), F.lit(0),
                            lambda s, v: s + F.coalesce(v, F.lit(0))), F.lit(0))).alias("extras"))

    per = docs.select(F.col("file_id").cast("long").alias("file_id"), F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("doc.innings"), F.lit(1))), one_innings)).alias("t"))
    return per.where(F.col("t.deliveries") > 0).select(
        "file_id", F.col("t.innings_no").cast("int").alias("innings_no"), "t.team",
        "t.runs", "t.wickets", F.col("t.deliveries").cast("long").alias("deliveries"),
        F.col("t.legal_balls").cast("long").alias("legal_balls"), "t.extras")


def _dismissal_list(d):
    """A delivery's dismissals as an array (wickets, or its own kind key)."""
    own = F.array(F.struct(d["kind"].alias("kind"), d["player_out"].alias("player_out"),
                           F.array().cast("array<struct<name:string>>").alias("fielders")))
    none = F.array().cast("array<struct<kind:string,player_out:string,"
                          "fielders:array<struct<name:string>>>>")
    return (F.when(F.size(F.coalesce(d["wickets"], F.array())) > 0, d["wickets"])
            .when(d["kind"].isNotNull(), own).otherwise(none))


def batter_runs_by_document(docs: DataFrame) -> DataFrame:
    """Per document and batter: runs and balls faced (no wides), computed
    inside the document row."""
    names = F.array_distinct(F.transform("flat", lambda x: x["d"]["batter"]))

    def one(b):
        faced = F.filter("flat", lambda x: x["d"]["batter"] == b)
        return F.struct(
            b.alias("batter"),
            F.aggregate(faced, F.lit(0).cast("long"),
                        lambda a, x: a + F.coalesce(x["d"]["runs"]["batter"], F.lit(0))).alias("runs"),
            F.size(F.filter(faced, lambda x: ~F.coalesce(
                F.map_contains_key(x["d"]["extras"], F.lit("wides")), F.lit(False))))
            .cast("long").alias("balls"))

    return docs.select("file_name", F.explode(F.transform(names, one)).alias("b")).select(
        "file_name", "b.batter", "b.runs", "b.balls")
