"""Reports over the combined all-text delivery table.

Two readings exist. The *literal* reports reproduce the project's original
SQL exactly: every row counts (repeats included), the match key is the match
number text ('' and other text read as 0), every "wicket" is a row count, and
season leaders are taken over the whole table. The *corrected* reports read
the columns as their names intend: identical rows count once, a match is one
source file, only real dismissals count and leaders are per season.

All of it is built-in aggregation: partial aggregates run map-side before
each shuffle, so a hot key (a venue or a match number holding a large share
of rows) only ever moves one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import (
    ascii_number,
    ball_token,
    credited_to_bowler,
    is_dismissal,
    number_or_zero,
    over_number_from_label,
    season_year,
)
from matchlake.operators.leaders import (
    leader_by_group,
    overall_leader,
    top_k_by_group,
    with_surrogate_ids,
)
from matchlake.session import checkpointed, stored_rows

# The trace is cut to 255 characters. A token is at least two characters
# ('.' and ':') plus one separator, so the first 86 tokens in order always
# reach past the cut; later tokens can never show.
TRACE_WIDTH = 255
TRACE_TOKENS_NEEDED = 86


def _num(c: str) -> Column:
    return ascii_number(c, dtype="bigint")


def _num0(c: str) -> Column:
    return number_or_zero(c, dtype="bigint")


def literal_match_key() -> Column:
    """The literal match key: match_number as a number, '' or text as 0."""
    return number_or_zero("match_number", dtype="int")


def credited_dismissal() -> Column:
    return is_dismissal("player_out") & credited_to_bowler("kind")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond)


# ----------------------------------------------------------------------------
# Literal reports
# ----------------------------------------------------------------------------

def match_summary(rows: DataFrame) -> DataFrame:
    """Match report as the project computes it, one row per match key.

    total_wickets_taken and total_6 are both the group's row count (the
    original counts a column that is never NULL, and COUNT(*)). The trace
    lists '<over>.<ballno>:<runs_total>' tokens ordered as text by over and
    ballno, then by the file number and runs, cut to 255 characters.
    """
    r = rows.select(
        literal_match_key().alias("match_number"),
        _num0("runs_total").alias("rt"),
        _num0("runs_batter").alias("rb"),
        "over", "ballno", "runs_total",
        _num(F.regexp_extract("source_file", r"^(.*)\.csv\z", 1)).alias("file_no"),
    )
    totals = r.groupBy("match_number").agg(
        F.sum("rt").alias("total_runs_scored"),
        F.count(F.lit(1)).alias("total_wickets_taken"),
        F.count(F.lit(1)).alias("total_6"),
        _count_if(F.col("rb") == 4).alias("total_4"),
    )
    order = [F.col("over"), F.col("ballno"), F.col("file_no"), F.col("runs_total")]
    w = Window.partitionBy("match_number").orderBy(*order)
    first_tokens = (r.withColumn("_k", F.row_number().over(w))
                    .where(F.col("_k") <= TRACE_TOKENS_NEEDED)
                    .select("match_number", "_k",
                            ball_token("over", "ballno", "runs_total").alias("_t")))
    trace = first_tokens.groupBy("match_number").agg(
        F.substring(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_k", "_t"))),
                                     lambda x: x["_t"]), " "),
            1, TRACE_WIDTH).alias("runs_in_each_over"))
    return (totals.join(trace, "match_number")
            .select(F.col("match_number").cast("int").alias("match_number"),
                    F.col("total_runs_scored").cast("long"),
                    F.col("total_wickets_taken").cast("long"),
                    F.col("total_6").cast("long"),
                    F.col("total_4").cast("long"),
                    "runs_in_each_over"))


def player_stats(rows: DataFrame) -> DataFrame:
    """Player report as the project computes it: one row per batter and one
    per bowler. A bowler's match count is the table's global match count and
    its wickets are its row count; leaders are over the whole table."""
    r = rows.select("batter", "bowler", literal_match_key().alias("k"),
                    _num0("runs_batter").alias("rb"))
    matches_overall = r.select(F.count_distinct("k")).scalar()
    bat = r.groupBy("batter").agg(F.count_distinct("k").alias("m"), F.sum("rb").alias("runs"))
    bowl = r.groupBy("bowler").agg(F.count(F.lit(1)).alias("w"))
    return _player_rows(bat, bowl, matches_overall)


#: Compares names as the project's database does: letters by their base form,
#: whatever their case and accents.
SAME_NAME = "UNICODE_CI_AI"


def player_stats_collated(rows: DataFrame) -> DataFrame:
    """``player_stats`` where names that differ only in case or accents are one
    player, shown under the spelling that most of the player's rows have."""
    r = rows.select("batter", "bowler", literal_match_key().alias("k"),
                    _num0("runs_batter").alias("rb"))

    def players(role: str, *figures: Column) -> DataFrame:
        named = r.withColumn("player", F.collate(role, SAME_NAME))
        shown = leader_by_group(named.groupBy("player", role).agg(F.count(F.lit(1)).alias("n")),
                                ["player"], role, "n", role)
        return named.groupBy("player").agg(*figures).join(shown, "player").drop("player")

    bat = players("batter", F.count_distinct("k").alias("m"), F.sum("rb").alias("runs"))
    bowl = players("bowler", F.count(F.lit(1)).alias("w"))
    return _player_rows(bat, bowl, r.select(F.count_distinct("k")).scalar())


def _player_rows(bat: DataFrame, bowl: DataFrame, matches_overall: Column) -> DataFrame:
    best_bat = overall_leader(bat, "batter", "runs")
    best_bowl = overall_leader(bowl, "bowler", "w")
    null_long, null_double, null_text = (F.lit(None).cast("long"), F.lit(None).cast("double"),
                                         F.lit(None).cast("string"))
    bat_rows = bat.select(
        F.concat("batter", F.lit(" (Batter)")).alias("player_name"),
        F.col("m").cast("long").alias("total_matches_played"),
        F.col("runs").cast("long").alias("total_runs_scored"),
        null_long.alias("total_wickets_taken"),
        (F.col("runs") / F.col("m")).cast("double").alias("batting_average"),
        null_double.alias("bowling_average"),
        F.concat(best_bat, F.lit(" (Batter)")).alias("best_batsman"),
        null_text.alias("best_bowler"))
    bowl_rows = bowl.select(
        F.concat("bowler", F.lit(" (Bowler)")).alias("player_name"),
        matches_overall.cast("long").alias("total_matches_played"),
        null_long.alias("total_runs_scored"),
        F.col("w").cast("long").alias("total_wickets_taken"),
        null_double.alias("batting_average"),
        (F.col("w") / matches_overall).cast("double").alias("bowling_average"),
        null_text.alias("best_batsman"),
        F.concat(best_bowl, F.lit(" (Bowler)")).alias("best_bowler"))
    return bat_rows.unionByName(bowl_rows)


def season_summary(rows: DataFrame) -> DataFrame:
    """Season report as the project computes it: per raw season string, with
    venue, run-scorer and wicket-taker leaders taken over the whole table."""
    r = rows.select("season", "venue", "winner", "batter", "bowler",
                    literal_match_key().alias("k"),
                    _num0("runs_total").alias("rt"), _num0("runs_batter").alias("rb"))
    per = r.groupBy("season").agg(
        F.count_distinct("k").alias("m"),
        F.sum("rt").alias("runs"),
        F.count(F.lit(1)).alias("w"),
        F.count_distinct("winner").alias("teams"),
        _count_if(F.col("rb") == 6).alias("total_6"),
        _count_if(F.col("rb") == 4).alias("total_4"),
    )
    venue = overall_leader(r.groupBy("venue").agg(F.count_distinct("k").alias("s")), "venue", "s")
    scorer = overall_leader(r.groupBy("batter").agg(F.sum("rt").alias("s")), "batter", "s")
    taker = overall_leader(r.groupBy("bowler").agg(F.count(F.lit(1)).alias("s")), "bowler", "s")
    return per.select(
        "season",
        season_year("season").alias("season_year"),
        F.col("m").cast("long").alias("total_matches_played"),
        F.col("runs").cast("double").alias("total_runs_scored"),
        F.col("w").cast("long").alias("total_wickets_taken"),
        (F.col("runs") / F.col("m")).cast("double").alias("average_runs_per_match"),
        (F.col("w") / F.col("m")).cast("double").alias("average_wickets_per_match"),
        venue.alias("most_popular_venue"),
        F.col("teams").cast("long").alias("team_performance_across_season"),
        F.col("total_6").cast("long"),
        F.col("total_4").cast("long"),
        scorer.alias("max_run_scorer"),
        taker.alias("max_wicket_taker"),
    )


# ----------------------------------------------------------------------------
# Corrected reports
# ----------------------------------------------------------------------------

def unique_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of the rows, identical rows counted once (a CSV loaded twice
    repeats every row). A digest stands for the whole row in the shuffle. Few
    rows repeat, so they are compared after the shuffle only: before it, a task
    would hold nearly all rows that it reads."""
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    return rows.select(*columns, digest.alias("_row")).repartition("_row").distinct().drop("_row")


def match_summary_corrected(rows: DataFrame) -> DataFrame:
    """One row per source file with real wicket, six and four counts and the
    full trace in delivery order (over decoded from its label, then ball)."""
    r = unique_rows(
        rows,
        "source_file", "season", "player_out",
        ascii_number("match_number", dtype="int").alias("mn"),
        _num("runs_total").alias("rt"), _num("runs_batter").alias("rb"),
        over_number_from_label("over").alias("_o"),
        ascii_number("ballno", dtype="int").alias("_b"),
        ball_token("over", "ballno", "runs_total").alias("_t"))
    return r.groupBy("source_file").agg(
        F.min("mn").alias("match_number"),
        F.min("season").alias("season"),
        F.sum("rt").cast("long").alias("total_runs_scored"),
        _count_if(is_dismissal("player_out")).cast("long").alias("total_wickets_taken"),
        _count_if(F.col("rb") == 6).cast("long").alias("total_6"),
        _count_if(F.col("rb") == 4).cast("long").alias("total_4"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_o", "_b", "_t"))),
                                 lambda x: x["_t"]), " ").alias("runs_in_each_over"),
    )


def player_stats_corrected(rows: DataFrame) -> DataFrame:
    """Per-player match counts, bowler-credited wickets, per-match averages
    and leaders, one row per batter and one per bowler."""
    # Read by four aggregates (two reports, two leaders): deduplicated once.
    r = checkpointed(unique_rows(rows, "source_file", "batter", "bowler",
                                 _num("runs_batter").alias("rb"), credited_dismissal().alias("cd")))
    bat = r.groupBy("batter").agg(F.count_distinct("source_file").alias("m"),
                                  F.sum("rb").alias("runs"))
    bowl = r.groupBy("bowler").agg(F.count_distinct("source_file").alias("m"),
                                   _count_if(F.col("cd")).alias("w"))
    best_bat = overall_leader(bat, "batter", "runs")
    best_bowl = overall_leader(bowl, "bowler", "w")
    null_long, null_double, null_text = (F.lit(None).cast("long"), F.lit(None).cast("double"),
                                         F.lit(None).cast("string"))
    bat_rows = bat.select(
        F.concat("batter", F.lit(" (Batter)")).alias("player_name"),
        F.col("m").cast("long").alias("total_matches_played"),
        F.col("runs").cast("long").alias("total_runs_scored"),
        null_long.alias("total_wickets_taken"),
        (F.col("runs") / F.col("m")).cast("double").alias("batting_average"),
        null_double.alias("bowling_average"),
        F.concat(best_bat, F.lit(" (Batter)")).alias("best_batsman"),
        null_text.alias("best_bowler"))
    bowl_rows = bowl.select(
        F.concat("bowler", F.lit(" (Bowler)")).alias("player_name"),
        F.col("m").cast("long").alias("total_matches_played"),
        null_long.alias("total_runs_scored"),
        F.col("w").cast("long").alias("total_wickets_taken"),
        null_double.alias("batting_average"),
        (F.col("w") / F.col("m")).cast("double").alias("bowling_average"),
        null_text.alias("best_batsman"),
        F.concat(best_bowl, F.lit(" (Bowler)")).alias("best_bowler"))
    return bat_rows.unionByName(bowl_rows)


def _season_figures_corrected(r: DataFrame, group: str) -> DataFrame:
    """Corrected season figures grouped by ``group`` ('season' or
    'season_year'); ``r`` has the prepared per-row columns."""
    per = r.groupBy(group).agg(
        F.count_distinct("source_file").alias("m"),
        F.sum("rt").alias("runs"),
        _count_if(F.col("dis")).alias("w"),
        F.count_distinct(F.when(F.col("winner_is_team"), F.col("winner"))).alias("teams"),
        _count_if(F.col("rb") == 6).alias("total_6"),
        _count_if(F.col("rb") == 4).alias("total_4"),
    )
    venue = leader_by_group(
        r.where("venue IS NOT NULL").groupBy(group, "venue")
        .agg(F.count_distinct("source_file").alias("s")),
        [group], "venue", "s", "most_popular_venue")
    scorer = leader_by_group(
        r.groupBy(group, "batter").agg(F.sum("rb").alias("s")),
        [group], "batter", "s", "max_run_scorer")
    taker = leader_by_group(
        r.where("cd").groupBy(group, "bowler").agg(F.count(F.lit(1)).alias("s")),
        [group], "bowler", "s", "max_wicket_taker")
    return (per.join(venue, group, "left").join(scorer, group, "left")
            .join(taker, group, "left"))


def _prepare_corrected(rows: DataFrame) -> DataFrame:
    """Distinct rows cut to the columns the corrected figures use. Several
    aggregates read the result, so it is deduplicated (one shuffle of the
    full rows) and checkpointed once."""
    return checkpointed(unique_rows(
        rows,
        "source_file", "season", "venue", "winner", "batter", "bowler",
        _num("runs_total").alias("rt"), _num("runs_batter").alias("rb"),
        is_dismissal("player_out").alias("dis"),
        credited_dismissal().alias("cd"),
        F.array_contains(F.split("teams", ",", -1), F.col("winner")).alias("winner_is_team")))


def season_summary_corrected(rows: DataFrame) -> DataFrame:
    """Per raw season: matches are source files, wickets are dismissals,
    winners count only when one of the teams, leaders within the season."""
    return _season_rows(_prepare_corrected(rows))


def season_summary_of_deliveries(deliveries: DataFrame) -> DataFrame:
    """``season_summary_corrected`` over typed deliveries of the full layout
    with their file_id: every row counts and a match is one file. Files without
    a season are left out."""
    return _season_rows(stored_rows(deliveries.where("season IS NOT NULL").select(
        F.col("file_id").alias("source_file"), "season", "venue", "winner", "batter", "bowler",
        F.col("runs_total").cast("long").alias("rt"), F.col("runs_batter").cast("long").alias("rb"),
        is_dismissal("player_out").alias("dis"), credited_dismissal().alias("cd"),
        F.array_contains(F.split("teams", ",", -1), F.col("winner")).alias("winner_is_team"))))


def _season_rows(r: DataFrame) -> DataFrame:
    fig = _season_figures_corrected(r, "season")
    return fig.select(
        "season",
        season_year("season").alias("season_year"),
        F.col("m").cast("long").alias("total_matches_played"),
        F.col("runs").cast("long").alias("total_runs_scored"),
        F.col("w").cast("long").alias("total_wickets_taken"),
        (F.col("runs") / F.col("m")).cast("double").alias("average_runs_per_match"),
        (F.col("w") / F.col("m")).cast("double").alias("average_wickets_per_match"),
        "most_popular_venue",
        F.col("teams").cast("long").alias("team_performance_across_season"),
        F.col("total_6").cast("long"),
        F.col("total_4").cast("long"),
        "max_run_scorer",
        "max_wicket_taker",
    )


def season_year_figures_corrected(rows: DataFrame) -> DataFrame:
    """Corrected figures with all raw seasons of one year taken together,
    one row per non-NULL season year."""
    r = _prepare_corrected(rows).withColumn("season_year", season_year("season")) \
        .where(F.col("season_year").isNotNull())
    fig = _season_figures_corrected(r, "season_year")
    return fig.select(
        "season_year",
        F.col("m").alias("total_matches_played"),
        F.col("runs").alias("total_runs_scored"),
        F.col("w").alias("total_wickets_taken"),
        (F.col("runs") / F.col("m")).alias("average_runs_per_match"),
        (F.col("w") / F.col("m")).alias("average_wickets_per_match"),
        "most_popular_venue",
        F.col("teams").alias("team_performance_across_season"),
        "total_6", "total_4", "max_run_scorer", "max_wicket_taker",
    )


# ----------------------------------------------------------------------------
# Further analytics over the combined table
# ----------------------------------------------------------------------------

TYPED_COLUMNS = ["match_number", "ballno", "runs_batter", "runs_extras", "legbyes",
                 "wides", "noballs", "byes", "runs_total"]


def typed_deliveries(rows: DataFrame) -> DataFrame:
    """Numeric columns as INT (one to nine ASCII digits, else NULL)."""
    return rows.select(*[
        ascii_number(c, max_digits=9, dtype="int").alias(c) if c in TYPED_COLUMNS else F.col(c)
        for c in rows.columns])


def match_deliveries_lookup(rows: DataFrame, source_file: str) -> DataFrame:
    """All stored deliveries of one match file (an exact, pushed-down filter)."""
    return rows.where(F.col("source_file") == F.lit(source_file))


def match_number_collisions(rows: DataFrame) -> DataFrame:
    """Match numbers shared by several source files."""
    r = rows.select(ascii_number("match_number", dtype="int").alias("match_number"),
                    "source_file", "season").where(F.col("match_number").isNotNull())
    return (r.groupBy("match_number")
            .agg(F.count_distinct("source_file").alias("files"),
                 F.count_distinct("season").alias("seasons"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("files") > 1))


def batter_vs_bowler(rows: DataFrame) -> DataFrame:
    """Head-to-head record of every batter against every bowler."""
    r = unique_rows(
        rows,
        "batter", "bowler", _num("runs_batter").alias("rb"), _num("wides").alias("wd"),
        (credited_dismissal() & (F.col("player_out") == F.col("batter"))).alias("out"))
    return r.groupBy("batter", "bowler").agg(
        _count_if(F.col("wd") == 0).alias("balls"),
        F.sum("rb").alias("runs"),
        _count_if(F.col("rb") == 4).alias("fours"),
        _count_if(F.col("rb") == 6).alias("sixes"),
        _count_if(F.col("out")).alias("dismissals"))


def career_batting(rows: DataFrame) -> DataFrame:
    """Career batting record per batter: matches, runs, balls, boundaries,
    dismissals (rows anywhere naming the player out), average, strike rate."""
    u = unique_rows(rows, "source_file", "batter", "player_out",
                    _num("runs_batter").alias("rb"), _num("wides").alias("wd"))
    bat = u.groupBy("batter").agg(
        F.count_distinct("source_file").alias("matches"),
        F.sum("rb").alias("runs"),
        _count_if(F.col("wd") == 0).alias("balls"),
        _count_if(F.col("rb") == 4).alias("fours"),
        _count_if(F.col("rb") == 6).alias("sixes"))
    outs = u.groupBy(F.col("player_out").alias("batter")).agg(F.count(F.lit(1)).alias("outs"))
    j = bat.join(outs, "batter", "left").withColumn("outs", F.coalesce("outs", F.lit(0)))
    return j.select(
        "batter", "matches", "runs", "balls", "fours", "sixes",
        F.col("outs").cast("long").alias("outs"),
        F.when(F.col("outs") > 0, F.col("runs") / F.col("outs")).cast("double").alias("average"),
        F.when(F.col("balls") > 0, 100.0 * F.col("runs") / F.col("balls")).cast("double")
        .alias("strike_rate"))


def season_top_batters(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest run scorers of each season."""
    s = unique_rows(rows, "season", "batter", "runs_batter").groupBy("season", "batter").agg(
        F.sum(_num("runs_batter")).alias("runs"))
    return top_k_by_group(s, ["season"], "batter", "runs", k).select(
        "season", F.col("rank").cast("int"), "batter", F.col("runs").cast("long"))


def season_top_bowlers(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading wicket takers of each season (bowler-credited)."""
    s = (unique_rows(rows.where(credited_dismissal()), "season", "bowler")
         .groupBy("season", "bowler").agg(F.count(F.lit(1)).alias("wickets")))
    return top_k_by_group(s, ["season"], "bowler", "wickets", k).select(
        "season", F.col("rank").cast("int"), "bowler", F.col("wickets").cast("long"))


def extras_by_season(rows: DataFrame) -> DataFrame:
    """Extras conceded per season, split by kind."""
    extras = unique_rows(rows, "season", "wides", "noballs", "legbyes", "byes", "runs_extras")
    s = extras.groupBy("season").agg(
        F.sum(_num("wides")).alias("wides"),
        F.sum(_num("noballs")).alias("noballs"),
        F.sum(_num("legbyes")).alias("legbyes"),
        F.sum(_num("byes")).alias("byes"),
        F.sum(_num("runs_extras")).alias("total_extras"),
        F.count(F.lit(1)).alias("deliveries"))
    return s.select("season", "wides", "noballs", "legbyes", "byes", "total_extras",
                    (F.col("total_extras") - F.col("wides") - F.col("noballs")
                     - F.col("legbyes") - F.col("byes")).alias("other_extras"),
                    "deliveries")


def dismissal_kinds_by_season(rows: DataFrame) -> DataFrame:
    """Dismissals per season and kind, with the kind's share of the season."""
    s = (unique_rows(rows.where(is_dismissal("player_out")), "season", "kind")
         .groupBy("season", "kind").agg(F.count(F.lit(1)).alias("dismissals")))
    season_total = F.sum("dismissals").over(Window.partitionBy("season"))
    return s.select("season", "kind", "dismissals",
                    (F.col("dismissals") / season_total).cast("double").alias("share"))


def bowler_economy_by_season(rows: DataFrame) -> DataFrame:
    """Legal balls, runs conceded and economy per season and bowler."""
    r = unique_rows(rows, "season", "bowler", _num0("runs_batter").alias("rb"),
                    _num0("wides").alias("wd"), _num0("noballs").alias("nb"))
    s = r.groupBy("season", "bowler").agg(
        _count_if((F.col("wd") == 0) & (F.col("nb") == 0)).alias("balls"),
        F.sum(F.col("rb") + F.col("wd") + F.col("nb")).alias("runs_conceded"))
    return s.select("season", "bowler", "balls", "runs_conceded",
                    F.when(F.col("balls") > 0, 6.0 * F.col("runs_conceded") / F.col("balls"))
                    .cast("double").alias("economy"))


# ----------------------------------------------------------------------------
# Approximate analytics (sketches merge map-side; nothing exact is shuffled)
# ----------------------------------------------------------------------------

# Relative standard deviation for HyperLogLog++ sketches: 1%, well inside a
# 5% error allowance.
DISTINCT_RSD = 0.01


def approx_matches_per_batter(rows: DataFrame) -> DataFrame:
    """Estimated distinct source files per batter."""
    return rows.groupBy("batter").agg(
        F.approx_count_distinct("source_file", rsd=DISTINCT_RSD).cast("long").alias("matches"))


def approx_players_by_season(rows: DataFrame) -> DataFrame:
    """Estimated distinct batters, bowlers and players per season."""
    names = rows.select("season", F.explode(F.array(
        F.struct(F.lit("batter").alias("role"), F.col("batter").alias("name")),
        F.struct(F.lit("non_striker").alias("role"), F.col("non_striker").alias("name")),
        F.struct(F.lit("bowler").alias("role"), F.col("bowler").alias("name")),
    )).alias("p"))
    return names.groupBy("season").agg(
        F.approx_count_distinct(F.when(F.col("p.role") == "batter", F.col("p.name")),
                                rsd=DISTINCT_RSD).cast("long").alias("batters"),
        F.approx_count_distinct(F.when(F.col("p.role") == "bowler", F.col("p.name")),
                                rsd=DISTINCT_RSD).cast("long").alias("bowlers"),
        F.approx_count_distinct("p.name", rsd=DISTINCT_RSD).cast("long").alias("players"))


def approx_top_run_scorers(rows: DataFrame, k: int = 100) -> DataFrame:
    """Heaviest run scorers in one scan: per-batter sums combine map-side and
    a top-``k`` keeps the largest. The totals are exact, which satisfies any
    error allowance; with ``k`` = 100 every batter holding at least 1% of all
    runs is listed."""
    s = rows.groupBy("batter").agg(F.sum(_num0("runs_batter")).alias("runs"))
    return s.orderBy(F.col("runs").desc(), F.col("batter").asc()).limit(k) \
        .select("batter", F.col("runs").cast("long"))


def report_with_ids(report: DataFrame, id_col: str, order: list[str],
                    start_after: int = 0) -> DataFrame:
    """Give report rows surrogate ids after ``start_after``, as the first column."""
    with_ids = with_surrogate_ids(report, id_col, order, start_after)
    return with_ids.select(id_col, *[c for c in report.columns])
