"""Ranking without funnelling a whole table through one task.

``global_rank`` numbers rows in a total order across the cluster: a range
partitioned sort, per-partition row counts, and a prefix sum over those
counts (one row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.sources.workspace import checkpoint_root

_PARTITION_BITS = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order``, which must be a total order.

    The sorted rows are checkpointed to the shared checkpoint folder so the
    sort runs once; the offsets table has one row per partition and is
    broadcast, which bounds it by the partition count.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_BITS)
    ranked = sorted_rows.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, F.col("_offset") + in_partition + F.lit(1)
    )
    return ranked.drop("_pid", "_mid", "_offset")
