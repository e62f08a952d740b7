"""Forecast of innings totals after every over.

How many runs an innings still brings is learned from all other matches: from
innings of the same match type after as many overs with as many wickets lost,
then from those after as many overs, then from the type's usual total. Each
level leans on the next, the more so the fewer innings it has.

A match's own innings are taken out of every sum before it is used. All sums
are of whole numbers, so what is left is exactly what the other matches give,
and nothing that happens later in a match can change its forecasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.flatten import delivery_events
from matchlake.session import checkpointed

#: A level counts its own mean as much as the next level's once it has this
#: many innings.
PATIENCE = 4


def innings_progress(docs: DataFrame) -> DataFrame:
    """One row per over of each innings: match_type, wickets lost and runs so
    far, and the runs of the whole innings."""
    docs = docs.withColumn("match_type", F.coalesce("doc.info.match_type", F.lit("")))
    overs = (delivery_events(docs, "match_type")
             .groupBy("file_name", "file_id", "match_type", "innings_no", "over_no")
             .agg(F.sum("runs_total").alias("runs"), F.sum("n_dis").alias("lost")))
    innings = Window.partitionBy("file_name", "file_id", "innings_no")
    so_far = innings.orderBy("over_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return overs.select(
        "file_name", "file_id", "match_type", "innings_no", "over_no",
        F.sum("lost").over(so_far).alias("wickets"),
        F.sum("runs").over(so_far).cast("long").alias("runs_so_far"),
        F.sum("runs").over(innings).cast("long").alias("final_total"))


def _others(rows: DataFrame, value: Column, name: str, *level: str) -> DataFrame:
    """Adds the sum and count of ``value`` over the other matches' rows of the
    same ``level``. The levels are few, whatever the number of matches."""
    total, n = f"{name}_sum", f"{name}_n"
    sums = [F.sum(value).alias("_sum"), F.count(value).alias("_n")]
    own = rows.groupBy("file_name", *level).agg(*sums)
    every = rows.groupBy(*level).agg(*sums).select(
        *level, F.col("_sum").alias("_all_sum"), F.col("_n").alias("_all_n"))
    rest = own.join(every, list(level)).select(
        "file_name", *level, (F.col("_all_sum") - F.col("_sum")).alias(total),
        (F.col("_all_n") - F.col("_n")).alias(n))
    return rows.join(rest, ["file_name", *level])


def innings_total_forecast(docs: DataFrame) -> DataFrame:
    """After each over: runs_so_far, the final_total and its forecast
    predicted_total, never below runs_so_far."""
    rows = checkpointed(innings_progress(docs))
    left = F.col("final_total") - F.col("runs_so_far")
    first = F.when(F.col("over_no") == 1, F.col("final_total"))
    rows = _others(rows, first, "total", "match_type")
    rows = _others(rows, left, "over", "match_type", "over_no")
    rows = _others(rows, left, "state", "match_type", "over_no", "wickets")

    def lean(name: str, other: Column) -> Column:
        return ((F.coalesce(f"{name}_sum", F.lit(0)) + PATIENCE * other)
                / (F.col(f"{name}_n") + PATIENCE))

    usual = F.coalesce(F.col("total_sum") / F.nullif(F.col("total_n"), F.lit(0)),
                       F.col("runs_so_far"))
    still = lean("state", lean("over", F.greatest(usual - F.col("runs_so_far"), F.lit(0.0))))
    return rows.select(
        "file_id", "innings_no", "over_no", "runs_so_far", "final_total",
        (F.col("runs_so_far") + F.greatest(still, F.lit(0.0))).cast("double").alias("predicted_total"))
