"""Rebuilding posts from the line stream.

A post that holds line breaks reaches the line stream as several rows received
exactly 1 µs apart. Numbering the distinct arrival instants in order makes
instant minus number the same for all instants that follow each other without
a gap, so posts of any length come from one distributed sort and one grouping.

Posts that happen to land 1 µs apart cannot be told from one post and are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.epoch import epoch_micros
from tagpulse.operators.ranking import global_rank


def relay_posts(lines: DataFrame) -> DataFrame:
    """One row per reassembled post: ``received_at`` of its first line, ``lines`` and ``text``.

    ``text`` joins the lines with LF; a trailing CR stays on its line. Rows
    sharing one arrival instant keep line order. Exact repeats of a row (a
    landed file delivered twice) are one row here. A row without an arrival
    time is a post of its own.
    """
    rows = lines.select("line", epoch_micros(F.col("received_at")).alias("t")).distinct()
    instants = global_rank(rows.where("t IS NOT NULL").select("t").distinct(), [F.col("t").asc()])
    runs = instants.select("t", (F.col("t") - F.col("rank")).alias("run"))
    alone = F.when(F.col("t").isNull(), F.col("line")).alias("alone")
    posts = rows.join(runs, "t", "left").groupBy("run", alone).agg(
        F.min("t").alias("start"),
        F.array_sort(F.collect_list(F.struct("t", "line"))).alias("_parts"),
        F.count(F.lit(1)).alias("lines"),
    )
    return posts.select(
        F.timestamp_micros("start").alias("received_at"),
        "lines",
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"),
    )
