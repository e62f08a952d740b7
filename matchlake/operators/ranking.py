"""Dense 1..n positions over a whole DataFrame without a single-task window.

Rows are range-partitioned on the sort key (contiguous key ranges per
partition, bounds sampled once per exchange), numbered inside each partition,
and each partition's row count turns into an offset through a scan over one
row per partition. The final join of offsets is against a table with one row
per partition, a size known up front and small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import checkpointed


def global_positions(df: DataFrame, order: list[Column], position_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``position_col`` = 1..n over ``df`` in ``order`` (which must be a
    total order: include a unique tie-break)."""
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Stored once: both the sizes and the result must see the same ranges.
    ranged = checkpointed(df.repartitionByRange(n, *order)
                          .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(position_col, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
