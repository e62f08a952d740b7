"""Joins on keys that a large share of all rows may have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key counts as hot if more than one in this many rows has it, so there are
#: fewer hot keys than this, however large the tables are.
HOT_SHARE = 1000


def join_hot(rows: DataFrame, lookup: DataFrame, key: str, times: Column | str) -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row for each ``key``.

    ``times`` is a column of ``lookup``: how many ``rows`` have its key. The
    hot keys are broadcast, which leaves their rows where they are; only rows
    with other keys are shuffled. Rows without a partner are left out.
    """
    times = F.col(times) if isinstance(times, str) else times
    total = lookup.select(F.coalesce(F.sum(times), F.lit(0))).scalar()
    hot = times * HOT_SHARE > total
    hot_keys = F.broadcast(lookup.where(hot))
    return rows.join(hot_keys, key).unionByName(
        rows.join(F.broadcast(lookup.where(hot).select(key)), key, "left_anti")
        .join(lookup.where(~hot), key))
