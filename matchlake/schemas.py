"""Explicit schemas: the match document, the landing table and the layouts."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()

FIELDER = T.StructType([T.StructField("name", _S)])

WICKET = T.StructType([
    T.StructField("kind", _S),
    T.StructField("player_out", _S),
    T.StructField("fielders", T.ArrayType(FIELDER)),
])

DELIVERY = T.StructType([
    T.StructField("batter", _S),
    T.StructField("bowler", _S),
    T.StructField("non_striker", _S),
    T.StructField("runs", T.StructType([
        T.StructField("batter", _I),
        T.StructField("extras", _I),
        T.StructField("total", _I),
    ])),
    # An open map: every key is kept, whatever extras kinds a document uses.
    T.StructField("extras", T.MapType(_S, _I)),
    T.StructField("wickets", T.ArrayType(WICKET)),
    # Older documents record a dismissal on the delivery itself.
    T.StructField("kind", _S),
    T.StructField("player_out", _S),
])

INNINGS = T.StructType([
    T.StructField("team", _S),
    T.StructField("overs", T.ArrayType(T.StructType([
        T.StructField("deliveries", T.ArrayType(DELIVERY)),
    ]))),
])

INFO = T.StructType([
    T.StructField("event", T.StructType([T.StructField("match_number", _I)])),
    # A season may be written as text or as a bare JSON number; reading it as
    # a string keeps "2009/10" and turns 2009 into "2009".
    T.StructField("season", _S),
    T.StructField("city", _S),
    T.StructField("venue", _S),
    T.StructField("gender", _S),
    T.StructField("match_type", _S),
    T.StructField("teams", T.ArrayType(_S)),
    T.StructField("toss", T.StructType([
        T.StructField("winner", _S),
        T.StructField("decision", _S),
    ])),
    T.StructField("officials", T.StructType([
        T.StructField("umpires", T.ArrayType(_S)),
    ])),
    T.StructField("outcome", T.StructType([
        T.StructField("winner", _S),
        T.StructField("result", _S),
    ])),
    T.StructField("player_of_match", T.ArrayType(_S)),
])

MATCH_DOCUMENT = T.StructType([
    T.StructField("info", INFO),
    T.StructField("innings", T.ArrayType(INNINGS)),
])

# One landed file: its name, modification time, size and whole text.
LANDING = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", _S),
])

LEDGER = T.StructType([
    T.StructField("file_name", _S),
    T.StructField("process_time", _S),
])

# Column order of the three delivery layouts.
FULL_LAYOUT = [
    "match_number", "season", "city", "venue", "gender", "umpires", "winner",
    "player_of_match", "match_type", "toss_winner", "toss_decision", "teams",
    "team", "over", "ballno", "batter", "bowler", "non_striker", "runs_batter",
    "runs_extras", "legbyes", "wides", "noballs", "byes", "kind", "player_out",
    "fielders", "runs_total",
]

BASIC_LAYOUT = [
    "match_number", "season", "city", "venue", "gender", "match_type",
    "toss_winner", "toss_decision", "teams", "team", "over", "ballno",
    "batter", "bowler", "non_striker", "runs_batter", "runs_total", "legbyes",
    "wides", "noballs", "byes",
]

REPORTED_LAYOUT = [c for c in FULL_LAYOUT if c != "fielders"]

# Integer columns of the layouts; everything else is text.
INT_COLUMNS = {
    "match_number", "ballno", "runs_batter", "runs_extras", "legbyes", "wides",
    "noballs", "byes", "runs_total",
}

# Text widths of the combined table: season is limited to 10 characters,
# every other column to 255.
SEASON_WIDTH = 10
TEXT_WIDTH = 255

# The season report table as stored.
SEASON_REPORT = T.StructType([
    T.StructField("season_id", _I),
    T.StructField("season_year", _I),
    T.StructField("total_matches_played", _I),
    T.StructField("total_runs_scored", T.FloatType()),
    T.StructField("total_wickets_taken", _I),
    T.StructField("average_runs_per_match", T.FloatType()),
    T.StructField("average_wickets_per_match", T.FloatType()),
    T.StructField("most_popular_venue", _S),
    T.StructField("team_performance_across_season", _I),
    T.StructField("total_6", _I),
    T.StructField("total_4", _I),
    T.StructField("max_run_scorer", _S),
    T.StructField("max_wicket_taker", _S),
])
