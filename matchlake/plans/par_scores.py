"""Runs that a first innings still brings, by overs gone and wickets lost.

The means of single states jump about where few innings reached them. The
table is therefore smoothed by the one thing that is certain: with more overs
gone and no wicket fewer lost, no more runs are to be expected. Of all tables
that keep this order the one closest to the observed innings is taken (least
squares, weighted by observations).

Spark reduces all innings to one row for each state. The states of a match
type are as many as its overs times wickets, whatever the number of innings,
so each match type's table is smoothed as one small group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import NOT_OUT_KINDS
from matchlake.operators.flatten import delivery_events
from matchlake.plans.scorecards import count_dismissals


def first_innings_states(docs: DataFrame) -> DataFrame:
    """One row per match_type, over_no and wickets lost by its end, over all
    first innings: observations and the sum of the runs that were to come."""
    docs = docs.withColumn("match_type", F.col("doc.info.match_type")).where("match_type IS NOT NULL")
    overs = (delivery_events(docs, "match_type").where("innings_no = 1")
             .groupBy("file_name", "match_type", "over_no")
             .agg(F.coalesce(F.sum("runs_total"), F.lit(0)).alias("runs"),
                  F.sum(count_dismissals(NOT_OUT_KINDS)).alias("lost")))
    in_order = Window.partitionBy("file_name").orderBy("over_no")
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (overs.select("match_type", "over_no", F.sum("lost").over(so_far).alias("wickets"),
                         F.coalesce(F.sum("runs").over(later), F.lit(0)).alias("to_come"))
            .groupBy("match_type", "over_no", "wickets")
            .agg(F.count(F.lit(1)).alias("observations"), F.sum("to_come").alias("runs")))


def _staircase(gain: np.ndarray) -> tuple[int, np.ndarray]:
    """The greatest sum of ``gain`` over a corner of the grid that holds, with
    any cell, all cells above and left of it; and that corner as a mask."""
    rows, columns = gain.shape
    sums = np.zeros((rows, columns + 1), object)
    sums[:, 1:] = np.cumsum(gain, axis=1)
    best = sums.copy()  # best[r, c]: rows up to r, with c cells taken from row r
    for r in range(1, rows):
        best[r] += np.maximum.accumulate(best[r - 1][::-1])[::-1]
    corner, least = np.zeros(gain.shape, bool), 0
    for r in range(rows - 1, -1, -1):
        least += int(np.argmax(best[r, least:]))
        corner[r, :least] = True
    return best[-1].max(), corner


def falling_means(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The least-squares fit to cells with ``count`` observations that add up
    to ``total``, falling or level along both axes. Cells without observations
    set no limits; they are NaN.

    A set of cells gets its mean unless some corner of it lies above that mean
    on balance; then the corner with the greatest surplus and the rest are
    fitted apart. All sums are of whole numbers, so the result is exact.
    """
    fitted = np.full(count.shape, np.nan)
    waiting = [count > 0]
    while waiting:
        cells = waiting.pop()
        n, runs = int(count[cells].sum()), int(total[cells].sum())
        if not n:
            continue
        surplus = np.where(cells, total.astype(object) * n - count.astype(object) * runs, 0)
        most, corner = _staircase(surplus)
        if most > 0:
            waiting += [cells & corner, cells & ~corner]
        else:
            fitted[cells] = runs / n
    return fitted


def _smoothed(states: pd.DataFrame) -> pd.DataFrame:
    overs, over = np.unique(states.over_no, return_inverse=True)
    wickets, lost = np.unique(states.wickets, return_inverse=True)
    count, total = np.zeros((2, len(overs), len(wickets)), np.int64)
    count[over, lost], total[over, lost] = states.observations, states.runs
    return states.assign(mean_runs=states.runs / states.observations,
                         expected_runs=falling_means(count, total)[over, lost]).drop(columns="runs")


def runs_still_to_come(docs: DataFrame) -> DataFrame:
    """Per match_type, over_no and wickets lost: observations, their mean_runs
    to come and the smoothed expected_runs. Documents without a match type are
    left out; a state that no innings was in has no row."""
    return first_innings_states(docs).groupBy("match_type").applyInPandas(
        _smoothed, "match_type string, over_no int, wickets long, observations long, "
                   "mean_runs double, expected_runs double")
