"""Carry match numbers and cities forward in file order.

In ascending file id, a missing match number is the previous file's filled
number plus one, and a missing city is the previous filled city; nothing is
filled before the first known value.

With r the row's rank in file order, the filled number is
``last_non_null(match_number - r) + r``: a prefix scan. A single global
window would funnel every header through one task, so the scan runs in two
levels. Headers are range-partitioned into buckets of consecutive file ids with
about as many rows each, however the ids are spread; each bucket is scanned by its own window task, reduced to one summary row (row count, last
known value), the summaries are scanned in bucket order (one row per bucket,
so tiny), and the carry-in is joined back to the bucket's rows.

The bucket-level rows feed both the summary and the final join, so they are
checkpointed once (to the session's checkpoint folder): the headers are
computed a single time, however costly their source (parsing documents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import checkpointed

def fill_in_order(headers: DataFrame, order_col: str = "file_id",
                  number_col: str = "match_number", text_col: str = "city",
                  buckets: int | None = None) -> DataFrame:
    """Fill gaps of ``number_col`` (previous + 1) and ``text_col`` (previous
    value) in ascending ``order_col``; ``order_col`` must be unique.

    Adds ``<number_col>_filled`` and ``<text_col>_filled`` flags, true when the
    row lacked the value and a filled value was set; the value columns are
    replaced by their filled versions. ``buckets`` defaults to the session's
    number of shuffle partitions.
    """
    buckets = buckets or int(headers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num, txt = F.col(number_col), F.col(text_col)
    in_bucket = Window.partitionBy("_bucket").orderBy(order_col)
    upto_row = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Stored first: sampling the key ranges would compute the headers twice.
    local = (checkpointed(headers).repartitionByRange(buckets, order_col)
             .withColumn("_bucket", F.spark_partition_id())
             .withColumn("_r", F.row_number().over(in_bucket))
             .withColumn("_num_base", F.last(num - F.col("_r"), ignorenulls=True).over(upto_row))
             .withColumn("_txt_last", F.last(txt, ignorenulls=True).over(upto_row)))
    local = checkpointed(local)

    summary = (local.groupBy("_bucket")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.max_by(num - F.col("_r"), F.when(num.isNotNull(), F.col("_r"))).alias("_b_base"),
                    F.max_by(txt, F.when(txt.isNotNull(), F.col("_r"))).alias("_b_txt")))
    # One row per bucket: this window scans the bucket summaries only.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (summary
             .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .withColumn("_g_base", F.col("_b_base") - F.col("_offset"))
             .withColumn("_carry_base", F.last("_g_base", ignorenulls=True).over(before))
             .withColumn("_carry_txt", F.last("_b_txt", ignorenulls=True).over(before))
             .select("_bucket", "_offset", "_carry_base", "_carry_txt"))

    rank = F.col("_offset") + F.col("_r")
    base = F.coalesce(F.col("_num_base") - F.col("_offset"), F.col("_carry_base"))
    filled_num = F.when(num.isNotNull(), num).otherwise((base + rank).cast("int"))
    filled_txt = F.coalesce(txt, F.col("_txt_last"), F.col("_carry_txt"))
    return (local.join(carry, "_bucket")
            .withColumn(f"{number_col}_filled", num.isNull() & filled_num.isNotNull())
            .withColumn(f"{text_col}_filled", txt.isNull() & filled_txt.isNotNull())
            .withColumn(number_col, filled_num)
            .withColumn(text_col, filled_txt)
            .drop("_bucket", "_r", "_num_base", "_txt_last", "_offset", "_carry_base", "_carry_txt"))
