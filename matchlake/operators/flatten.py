"""Flatten parsed match documents into deliveries, wickets and headers.

Unnesting is row-local: the positioned-delivery array is built per document
and exploded with its position, so the delivery sequence needs no window and
no shuffle. Header filling works on one narrow row per file and is joined
back on file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.columns import credited_to_bowler, join_names, over_label
from matchlake.operators.fill import fill_in_order
from matchlake.schemas import BASIC_LAYOUT, FULL_LAYOUT, REPORTED_LAYOUT
from matchlake.session import held_by_all

_INFO_FIELDS = {
    "season": "doc.info.season",
    "venue": "doc.info.venue",
    "gender": "doc.info.gender",
    "match_type": "doc.info.match_type",
    "toss_winner": "doc.info.toss.winner",
    "toss_decision": "doc.info.toss.decision",
}


def headers(docs: DataFrame) -> DataFrame:
    """One narrow header row per usable document (arrays kept as arrays)."""
    return docs.select(
        "file_name", "file_id",
        F.col("doc.info.event.match_number").alias("match_number"),
        F.col("doc.info.city").alias("city"),
        *[F.col(path).alias(name) for name, path in _INFO_FIELDS.items()],
        F.col("doc.info.teams").alias("teams"),
        F.col("doc.info.officials.umpires").alias("umpires"),
        F.col("doc.info.outcome.winner").alias("winner"),
        F.col("doc.info.outcome.result").alias("result"),
        F.col("doc.info.player_of_match").alias("player_of_match"),
        F.size("doc.innings").alias("innings_count"),
        F.col("n_deliveries").cast("long").alias("deliveries"),
    )


def filled_headers(docs: DataFrame) -> DataFrame:
    """Headers with match number and city filled in ascending file id."""
    return fill_in_order(headers(docs))


def match_headers(docs: DataFrame) -> DataFrame:
    """Typed header row per file, with gaps filled and flagged."""
    return filled_headers(docs).select(
        "file_id", "match_number", "match_number_filled", "season", "city",
        "city_filled", "venue", "gender", "match_type", "teams", "toss_winner",
        "toss_decision", "umpires", "winner", "result", "player_of_match",
        "innings_count", "deliveries")


def positioned(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per delivery: file_id, delivery_seq, innings_no, team, over_no,
    ball_no and the delivery struct ``d``, plus the ``keep`` columns.

    Every generated row repeats the kept columns, so a kept ``doc`` is cut
    down to its ``info`` header first: repeating the whole document (all of
    its innings) on each of its deliveries would make a long match cost
    quadratic memory.
    """
    kept = [F.struct(F.col("doc.info").alias("info")).alias("doc") if k == "doc" else F.col(k)
            for k in keep]
    names = list(keep)
    return (docs
            .select("file_id", *kept, F.posexplode("flat").alias("pos", "x"))
            .select("file_id", *names,
                    (F.col("pos") + 1).alias("delivery_seq"),
                    "x.innings_no", "x.team", "x.over_no", "x.ball_no", "x.d"))


def _extras_value(key: str) -> Column:
    return F.coalesce(F.col("d.extras").getItem(key), F.lit(0))


def _extras_sum() -> Column:
    return F.coalesce(
        F.aggregate(F.map_values("d.extras"), F.lit(0),
                    lambda acc, v: acc + F.coalesce(v, F.lit(0))),
        F.lit(0))


def _six_ball_columns() -> list[Column]:
    seq0 = F.col("delivery_seq") - 1
    over_counter = (F.floor(seq0 / 6) + 1).cast("int")
    return [over_label(over_counter).alias("over"), ((seq0 % 6) + 1).cast("int").alias("ballno")]


_DISMISSALS_TYPE = ("array<struct<kind:string,player_out:string,"
                    "fielders:array<struct<name:string>>>>")


def _dismissals() -> Column:
    """The delivery's dismissals: its wickets entries, or else one entry from
    the delivery's own kind and player_out keys, or none."""
    own = F.array(F.struct(
        F.col("d.kind").alias("kind"),
        F.col("d.player_out").alias("player_out"),
        F.array().cast("array<struct<name:string>>").alias("fielders")))
    wickets = F.col("d.wickets")
    return (F.when(F.size(F.coalesce(wickets, F.array())) > 0, wickets)
            .when(F.col("d.kind").isNotNull(), own)
            .otherwise(F.array().cast(_DISMISSALS_TYPE)))


def _delivery_fields() -> dict[str, Column]:
    return {
        "batter": F.col("d.batter"),
        "bowler": F.col("d.bowler"),
        "non_striker": F.col("d.non_striker"),
        "runs_batter": F.col("d.runs.batter"),
        "runs_total": F.col("d.runs.total"),
        "legbyes": _extras_value("legbyes"),
        "wides": _extras_value("wides"),
        "noballs": _extras_value("noballs"),
        "byes": _extras_value("byes"),
    }


def deliveries_full(docs: DataFrame, filled: DataFrame | None = None) -> DataFrame:
    """The 28-column full layout keyed by (file_id, delivery_seq).

    Match numbers and cities are filled across files (or taken from
    ``filled``: file_name, match_number, city, e.g. a stored batch manifest);
    over and ball count six deliveries at a time through the whole match;
    extras are summed from the map; the first wicket gives kind, player_out
    and fielders.
    """
    filled = (filled if filled is not None else filled_headers(docs)).select(
        "file_name", F.struct("match_number", "city").alias("fill"))
    return _full_layout(docs.join(held_by_all(filled), "file_name"))


def deliveries_as_landed(docs: DataFrame) -> DataFrame:
    """The full layout with missing match numbers and cities left missing."""
    return _full_layout(docs.withColumn("fill", F.struct(
        F.col("doc.info.event.match_number").alias("match_number"),
        F.col("doc.info.city").alias("city"))))


def _full_layout(docs: DataFrame) -> DataFrame:
    rows = positioned(docs, "doc", "fill")
    first = F.get(F.col("d.wickets"), 0)
    cols = {
        "match_number": F.col("fill.match_number"),
        "city": F.col("fill.city"),
        "umpires": join_names("doc.info.officials.umpires"),
        "winner": F.coalesce("doc.info.outcome.winner", "doc.info.outcome.result"),
        "player_of_match": join_names("doc.info.player_of_match"),
        "teams": join_names("doc.info.teams"),
        "runs_extras": _extras_sum(),
        "kind": F.coalesce(first["kind"], F.lit("-")),
        "player_out": F.coalesce(first["player_out"], F.lit("-")),
        "fielders": F.concat_ws("-", F.transform(first["fielders"], lambda f: f["name"])),
    }
    return _layout(rows, FULL_LAYOUT, cols)


def deliveries_basic(docs: DataFrame) -> DataFrame:
    """The 21-column basic layout: no filling, ball number runs 1..n."""
    rows = positioned(docs, "doc")
    cols = {
        "match_number": F.col("doc.info.event.match_number"),
        "city": F.col("doc.info.city"),
        "teams": join_names("doc.info.teams"),
        "ballno": F.col("delivery_seq"),
    }
    return _layout(rows, BASIC_LAYOUT, cols)


def deliveries_reported(docs: DataFrame) -> DataFrame:
    """The 27-column reported layout: extras as the document reports them,
    dismissal keys read from the delivery itself ('' when absent)."""
    rows = positioned(docs, "doc")
    cols = {
        "match_number": F.col("doc.info.event.match_number"),
        "city": F.col("doc.info.city"),
        "umpires": join_names("doc.info.officials.umpires"),
        "winner": F.coalesce("doc.info.outcome.winner", "doc.info.outcome.result", F.lit("")),
        "player_of_match": join_names("doc.info.player_of_match"),
        "teams": join_names("doc.info.teams"),
        "runs_extras": F.col("d.runs.extras"),
        "kind": F.coalesce(F.col("d.kind"), F.lit("")),
        "player_out": F.coalesce(F.col("d.player_out"), F.lit("")),
    }
    return _layout(rows, REPORTED_LAYOUT, cols)


_INT_OUTPUT = {"match_number", "ballno", "runs_batter", "runs_extras", "legbyes",
               "wides", "noballs", "byes", "runs_total"}


def _layout(rows: DataFrame, layout: list[str], specific: dict[str, Column]) -> DataFrame:
    """Select ``layout`` columns in order: shared expressions, overridden by
    the layout's own ``specific`` ones; integer columns typed INT."""
    over, ballno = _six_ball_columns()
    named = {name: F.col(path) for name, path in _INFO_FIELDS.items()}
    named.update({"team": F.col("team"), "over": over, "ballno": ballno})
    named.update(_delivery_fields())
    named.update(specific)
    out = [F.col("file_id").cast("long").alias("file_id"),
           F.col("delivery_seq").cast("int").alias("delivery_seq")]
    for name in layout:
        expr = named[name]
        out.append((expr.cast("int") if name in _INT_OUTPUT else expr).alias(name))
    return rows.select(*out)


def delivery_facts(docs: DataFrame) -> DataFrame:
    """Typed deliveries with innings, over and ball positions as the document
    gives them, the extras map, and the first dismissal."""
    rows = positioned(docs).withColumn("_dis", _dismissals())
    first = F.get(F.col("_dis"), 0)
    return rows.select(
        F.col("file_id").cast("long").alias("file_id"),
        F.col("delivery_seq").cast("int").alias("delivery_seq"),
        F.col("innings_no").cast("int").alias("innings_no"),
        "team",
        F.col("over_no").cast("int").alias("over_no"),
        F.col("ball_no").cast("int").alias("ball_no"),
        F.col("d.batter").alias("batter"),
        F.col("d.bowler").alias("bowler"),
        F.col("d.non_striker").alias("non_striker"),
        F.col("d.runs.batter").alias("runs_batter"),
        F.col("d.runs.total").alias("runs_total"),
        F.coalesce(F.col("d.extras"), F.create_map().cast("map<string,int>")).alias("extras"),
        _extras_sum().alias("extras_sum"),
        F.col("d.runs.extras").alias("extras_reported"),
        F.size("_dis").cast("int").alias("wicket_count"),
        first["kind"].alias("kind"),
        first["player_out"].alias("player_out"),
        F.coalesce(F.transform(first["fielders"], lambda f: f["name"]),
                   F.array().cast("array<string>")).alias("fielders"),
    )


def wicket_details(docs: DataFrame) -> DataFrame:
    """One row per dismissal, including second dismissals on one delivery."""
    rows = positioned(docs).withColumn("_dis", _dismissals())
    return (rows
            .select("file_id", "delivery_seq", "innings_no", F.col("d.bowler").alias("bowler"),
                    F.posexplode("_dis").alias("pos", "w"))
            .select(
                F.col("file_id").cast("long").alias("file_id"),
                F.col("delivery_seq").cast("int").alias("delivery_seq"),
                (F.col("pos") + 1).cast("int").alias("wicket_no"),
                F.col("innings_no").cast("int").alias("innings_no"),
                F.col("w.kind").alias("kind"),
                F.col("w.player_out").alias("player_out"),
                F.coalesce(F.transform("w.fielders", lambda f: f["name"]),
                           F.array().cast("array<string>")).alias("fielders"),
                "bowler",
                credited_to_bowler("w.kind").alias("credited_to_bowler"),
            ))


__all__ = [
    "delivery_events", "deliveries_basic", "deliveries_full", "deliveries_reported",
    "delivery_facts", "filled_headers", "headers", "match_headers", "positioned",
    "wicket_details",
]


def delivery_events(docs: DataFrame, *keep: str) -> DataFrame:
    """Narrow per-delivery rows for scorecards, keyed by file name first
    (``keep``: further per-document columns of ``docs`` to carry along).

    Per-match figures group on (file_name, ...), so each match's rows are added
    up where its document was read before they are shuffled. Columns: file_name, file_id, delivery_seq,
    innings_no, team, over_no, ball_no, batter, bowler, non_striker,
    runs_batter, runs_total, extras_sum, extras_reported, has_wides,
    has_noballs, wides, noballs, legal, dis (dismissal structs), n_dis.
    """
    extras = F.col("d.extras")
    has_w = F.coalesce(F.map_contains_key(extras, F.lit("wides")), F.lit(False))
    has_nb = F.coalesce(F.map_contains_key(extras, F.lit("noballs")), F.lit(False))
    return (positioned(docs, "file_name", *keep)
            .withColumn("dis", _dismissals())
            .select("file_name", *keep,
                    F.col("file_id").cast("long").alias("file_id"),
                    F.col("delivery_seq").cast("int").alias("delivery_seq"),
                    F.col("innings_no").cast("int").alias("innings_no"),
                    "team",
                    F.col("over_no").cast("int").alias("over_no"),
                    F.col("ball_no").cast("int").alias("ball_no"),
                    F.col("d.batter").alias("batter"),
                    F.col("d.bowler").alias("bowler"),
                    F.col("d.non_striker").alias("non_striker"),
                    F.col("d.runs.batter").alias("runs_batter"),
                    F.col("d.runs.total").alias("runs_total"),
                    _extras_sum().alias("extras_sum"),
                    F.col("d.runs.extras").alias("extras_reported"),
                    F.col("d.extras").alias("extras"),
                    has_w.alias("has_wides"),
                    has_nb.alias("has_noballs"),
                    _extras_value("wides").alias("wides"),
                    _extras_value("noballs").alias("noballs"),
                    (~has_w & ~has_nb).alias("legal"),
                    "dis",
                    F.size("dis").alias("n_dis"),
                    F.col("d.wickets").alias("wickets"),
                    F.col("d.kind").alias("own_kind"),
                    F.col("d.player_out").alias("own_player_out")))
