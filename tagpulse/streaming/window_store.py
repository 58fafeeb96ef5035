"""Tables of window counts that stay right however late and in whatever order rows land.

Each micro-batch appends what it adds to each window, then recounts the hours
that it touched and puts the new counts in the place of the old ones. No
window is ever closed, so nothing is too late, nothing waits for the next row
and no state grows in memory. Readers see every window once, with its full
count; while an hour is replaced, they can miss it for a moment.

A batch that runs again after a failure appends the same rows under the same
batch number. They are told apart from the first ones by their key and count
once, and recounting twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.epoch import SECONDS_PER_HOUR, floor_div, utc_date

ADDED = "window_end BIGINT, word STRING, added BIGINT, hour BIGINT, batch_id BIGINT"

#: Rows for one task where a batch is logged and recounted, so that a large batch takes more tasks, not larger ones.
TASK_ROWS = 200_000


def hour_number(seconds: Column) -> Column:
    """Hours since the epoch, the unit in which stores are recounted and replaced."""
    return floor_div(seconds, SECONDS_PER_HOUR)


def open_store(spark: SparkSession, path: str, schema: str, *partitions: str) -> None:
    """Create a table without rows, so it can be read before any batch has some."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partitions).parquet(path)


def replace_hours(counts: DataFrame, path: str, *partitions: str) -> None:
    """Put recounted rows in place of the stored ones of the same partitions; others stay.

    Rows are sorted by their first two columns, so a reader of one tag skips most of a large file.
    """
    (
        counts.repartition(*partitions)
        .sortWithinPartitions(*partitions, *counts.columns[:2])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def tasks_for(rows: DataFrame) -> int:
    """How many tasks share ``rows``, with about ``TASK_ROWS`` for each."""
    return rows.count() // TASK_ROWS + 1


def append_to_log(rows: DataFrame, batch_id: int, path: str, folders: list[str], key: str) -> None:
    """Append a batch's rows under ``folders`` and ``batch_id``, sorted by ``key``.

    Each task takes a range of them, so most folders get one file and large ones several.
    """
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .repartitionByRange(tasks_for(rows), *folders, key)
        .sortWithinPartitions(*folders, "batch_id", key)
        .write.mode("append")
        .partitionBy(*folders, "batch_id")
        .parquet(path)
    )


def rows_of_hours(table: DataFrame, hours: DataFrame) -> DataFrame:
    """The stored rows of some hours; the bounds keep the scan to the folders in between."""
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    return table.where(F.col("hour").between(first, last)).join(hours, "hour", "left_semi")


def keep_counts(batch: DataFrame, batch_id: int, log: str, publish: Callable[[DataFrame], None]) -> None:
    """Add a batch's counts ``(window_end, word, total)`` and publish the full counts of the hours it touched.

    ``log`` is the folder of all additions. ``publish`` gets ``window_end``,
    ``word``, ``total`` and ``hour``. A batch without counts does nothing.
    """
    added = batch.select("window_end", "word", F.col("total").alias("added"), hour_number(F.col("window_end")).alias("hour"))
    added = added.persist()
    try:
        if added.isEmpty():
            return
        append_to_log(added, batch_id, log, ["hour"], "window_end")
        stored = rows_of_hours(added.sparkSession.read.schema(ADDED).parquet(log), added.select("hour").distinct())
        once = stored.dropDuplicates(["batch_id", "window_end", "word"])
        counts = once.groupBy("hour", "window_end", "word").agg(F.sum("added").alias("total")).persist()
        try:
            publish(counts)
        finally:
            counts.unpersist()
    finally:
        added.unpersist()


MENTIONS = "post_id BIGINT, window_end BIGINT, word STRING, added BIGINT, hour BIGINT, batch_id BIGINT"
DELETIONS = "post_id BIGINT, batch_id BIGINT"


def keep_counts_after_deletions(mentions: DataFrame, deleted: DataFrame, batch_id: int, log: str, store: str) -> None:
    """Add a batch's mentions and take back those of deleted posts, in this batch or any other.

    ``mentions`` holds ``post_id``, ``window_end``, ``word`` and ``added``, one
    row per post, window and word; ``deleted`` the ``post_id`` of each post that
    a notice names. Both are logged by post, so a notice finds the hours in
    which its post was counted, and a post that lands later finds its notice.
    Those hours are recounted in ``store``.
    """
    spark = mentions.sparkSession
    added = mentions.withColumn("hour", hour_number(F.col("window_end"))).persist()
    notices = deleted.distinct().persist()
    try:
        append_to_log(added, batch_id, f"{log}/mentions", ["hour"], "post_id")
        append_to_log(notices, batch_id, f"{log}/deletions", [], "post_id")
        logged = spark.read.schema(MENTIONS).parquet(f"{log}/mentions")
        # Ids follow the clock, so their bounds spare most of the log.
        first, last = notices.agg(F.min("post_id"), F.max("post_id")).first()
        hours = added.select("hour")
        if first is not None:
            named = logged.where(F.col("post_id").between(first, last)).join(notices, "post_id", "left_semi")
            hours = hours.union(named.select("hour"))
        hours = hours.distinct().persist()
        try:
            if hours.isEmpty():
                return
            counted = rows_of_hours(logged, hours)
            # The window spreads posts without an id.
            shared = counted.repartition(tasks_for(counted), "post_id", "window_end")
            once = shared.dropDuplicates(["batch_id", "post_id", "window_end", "word"])
            gone = spark.read.schema(DELETIONS).parquet(f"{log}/deletions").select("post_id").distinct()
            marked = once.join(gone.withColumn("gone", F.lit(True)), "post_id", "left")
            withdrawn = F.sum(F.when(F.col("gone"), F.col("added")).otherwise(0))
            counts = marked.groupBy("hour", "window_end", "word").agg(
                (F.sum("added") - withdrawn).alias("total"), withdrawn.alias("withdrawn")
            )
            replace_hours(counts, store, "hour")
        finally:
            hours.unpersist()
    finally:
        added.unpersist()
        notices.unpersist()


def with_date_and_hour(records: DataFrame) -> DataFrame:
    """Add the history store's partition columns, the UTC date and the hour of ``time``."""
    return records.withColumn("dt", utc_date(F.col("time"))).withColumn("hour", hour_number(F.col("time")))
