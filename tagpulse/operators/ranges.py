"""Totals over many time ranges at once, from stored sums over blocks of doubling length.

A block of level ``k`` holds ``2^k`` seconds and starts at a multiple of that.
Any range is made of at most two blocks per level, so a range over years reads
a few dozen sums per name, however many records it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.history import sum_count

SUMS_SCHEMA = "block BIGINT, name STRING, total BIGINT, level INT"


def block_sums(history: DataFrame, levels: int) -> DataFrame:
    """The summed counts of each name per block of the first ``levels`` levels.

    Records are added up by second first, so only one row per name and second
    is spread over the levels. A block whose counts are all NULL has total 0;
    one without records has no row.
    """
    seconds = history.where("time IS NOT NULL AND name IS NOT NULL").groupBy("name", "time").agg(sum_count().alias("count"))
    leveled = seconds.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    return leveled.groupBy(F.expr("shiftright(time, level)").alias("block"), "name", "level").agg(
        F.sum("count").alias("total")
    )


def range_blocks(start: Column, end: Column, levels: int) -> Column:
    """The blocks that make up ``[start, end]``, as structs of ``level`` and ``block``; none if ``start > end``.

    The range must be shorter than ``2^levels`` seconds.
    """

    def ends(level: Column) -> Column:
        # What lower levels left over: the blocks from `low` to before `high`.
        low = -F.call_function("shiftright", -start, level)
        high = F.call_function("shiftright", end + 1, level)
        return F.filter(
            F.array(
                F.when((low < high) & (low % 2 != 0), F.struct(level.alias("level"), low.alias("block"))),
                F.when((low < high) & (high % 2 != 0), F.struct(level.alias("level"), (high - 1).alias("block"))),
            ),
            F.isnotnull,
        )

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), ends))


def many_range_totals(requests: DataFrame, sums: DataFrame, levels: int) -> DataFrame:
    """Each request's total per name over its inclusive range, from ``block_sums``.

    ``requests`` holds ``start`` and ``end`` in epoch seconds and columns that
    identify a request, all of which are returned with ``name`` and ``total``.
    A name without a record in the range has no row.
    """
    wanted = requests.select("*", F.inline(range_blocks(F.col("start"), F.col("end"), levels)))
    return wanted.join(sums, ["level", "block"]).groupBy(*requests.columns, "name").agg(F.sum("total").alias("total"))


def levels_for(requests: DataFrame) -> int:
    """How many levels the longest of the requests needs."""
    longest = requests.agg(F.max(F.col("end") - F.col("start"))).first()[0] or 0
    return max(longest + 1, 1).bit_length()
