"""Repair of the combined delivery store: one spelling for each player.

Players' names come with outer spaces or in other letter case now and then,
which splits their figures. Matches that were loaded twice repeat all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.plans.combined import unique_rows
from matchlake.session import checkpointed, held_by_all

PLAYER_COLUMNS = ["batter", "bowler", "non_striker", "player_out"]
NO_NAMES = ["", "-"]


def respelled_names(rows: DataFrame) -> DataFrame:
    """Every spelling that differs from its player's usual one: name, usual.

    Names that agree without outer spaces and in lower case are one player.
    The usual spelling is the one without outer spaces that most deliveries
    have, ties going to the smallest; if all have outer spaces, they go."""
    plain = F.trim("name")
    spellings = (unique_rows(rows, F.array_distinct(F.array(*PLAYER_COLUMNS)).alias("names"))
                 .select(F.explode("names").alias("name")).where(~plain.isin(NO_NAMES))
                 .groupBy("name").agg(F.count(F.lit(1)).alias("n")))
    spellings = checkpointed(spellings.select("name", F.lower(plain).alias("player"), F.struct(
        F.when(F.col("name") == plain, -F.col("n")).otherwise(0).alias("votes"),
        plain.alias("spelling")).alias("rank")))
    usual = spellings.groupBy("player").agg(F.min("rank").alias("best"))
    return (spellings.join(usual, "player")
            .select("name", F.col("best.spelling").alias("usual")).where("name <> usual"))


def repaired_deliveries(rows: DataFrame) -> DataFrame:
    """``rows`` with every player's usual spelling; identical rows appear once.
    Only the spellings to replace are joined, which are few. Rows are compared
    after they are dealt out, so that no task holds all rows that it reads."""
    other = held_by_all(checkpointed(respelled_names(rows)))
    fixed = rows
    for column in PLAYER_COLUMNS:
        names = other.select(F.col("name").alias(column), F.col("usual").alias("_usual"))
        fixed = (fixed.join(names, column, "left")
                 .withColumn(column, F.coalesce("_usual", column)).drop("_usual"))
    return fixed.select(*rows.columns).repartition(*rows.columns).distinct()
