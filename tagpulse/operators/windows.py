"""Watched tag counts per 10-second event-time window and what derives from them.

Windows are tumbling, epoch-aligned and half-open: ``window_start =
floor(ts_us / 10^7) * 10`` seconds. Counting groups by ``(window_start,
word)`` with map-side partial aggregation, so a hot tag leaves one row per
task and window before the shuffle and needs no salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.epoch import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    hour_start,
    seconds_between,
    window_start_seconds,
)

WINDOW_SECONDS = 10
COUNT_COLUMNS = ["window_start", "window_end", "word", "total"]


def event_window(df: DataFrame, size_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Rows with an event time, with ``window_start`` and ``window_end`` in epoch seconds."""
    start = window_start_seconds(F.col("ts_us"), size_seconds)
    return (
        df.where(F.col("ts_us").isNotNull())
        .withColumn("window_start", start)
        .withColumn("window_end", F.col("window_start") + size_seconds)
    )


def windowed_tag_counts(
    watched: DataFrame, fold_case: bool = False, size_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Occurrences of each watched spelling (or folded tag) per event-time window.

    ``watched`` holds watched token rows with ``ts_us``, ``word`` and ``folded``.
    """
    key = F.col("folded") if fold_case else F.col("word")
    start = window_start_seconds(F.col("ts_us"), size_seconds)
    counts = (
        watched.where(F.col("ts_us").isNotNull())
        .groupBy(start.alias("window_start"), key.alias("word"))
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return counts.select("window_start", (F.col("window_start") + size_seconds).alias("window_end"), "word", "total")


def watched_tag_totals(watched: DataFrame) -> DataFrame:
    """Occurrences of each watched spelling over the whole feed, event time or not."""
    return watched.groupBy("word").agg(F.count(F.lit(1)).alias("total"))


def window_counts_ordered(counts: DataFrame) -> DataFrame:
    """Rank the counts of each window by total descending, then word ascending."""
    w = Window.partitionBy("window_start").orderBy(F.col("total").desc(), F.col("word").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def window_preview(ordered: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` ranked counts of each window, as a console preview shows them."""
    return ordered.where(F.col("rank") <= rows)


def tag_share_per_window(folded_counts: DataFrame) -> DataFrame:
    """Each tag's share of all watched occurrences in its window."""
    w = Window.partitionBy("window_start")
    return folded_counts.select(
        "window_start", "word", "total", (F.col("total") / F.sum("total").over(w)).alias("share")
    )


def distinct_posts_per_tag(watched: DataFrame, size_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window and folded tag, occurrences and the distinct posts carrying them."""
    rows = watched.where(F.col("ts_us").isNotNull() & F.col("post_id").isNotNull())
    return rows.groupBy(
        window_start_seconds(F.col("ts_us"), size_seconds).alias("window_start"), F.col("folded").alias("tag")
    ).agg(F.countDistinct("post_id").alias("posts"), F.count(F.lit(1)).alias("occurrences"))


def post_time_windows(posts: DataFrame, size_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every post with an event time and its tumbling window bounds."""
    return event_window(posts, size_seconds).select("post_id", "ts_us", "window_start", "window_end")


def _lag_seconds() -> F.Column:
    return seconds_between(epoch_micros(F.col("landed_at")), F.col("ts_us"))


def _is_late(allowed_seconds: int) -> F.Column:
    # The last whole second before landing, since the end of a far window in microseconds fits no BIGINT.
    return floor_div(epoch_micros(F.col("landed_at")) - 1, MICROS_PER_SECOND) >= F.col("window_end") + allowed_seconds


def late_posts(posts: DataFrame, allowed_seconds: int = 10, size_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Posts that landed more than ``allowed_seconds`` after their window closed."""
    windowed = event_window(posts, size_seconds)
    return windowed.where(_is_late(allowed_seconds)).select(
        "post_id", "ts_us", "landed_at", "window_end", _lag_seconds().alias("lag_seconds")
    )


def arrival_lag_by_hour(posts: DataFrame, allowed_seconds: int = 10, size_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per UTC event hour: posts, late posts and the mean and largest arrival lag."""
    windowed = event_window(posts, size_seconds)
    return windowed.groupBy(hour_start(F.col("ts_us")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(_is_late(allowed_seconds), F.lit(1))).alias("late_posts"),
        F.avg(_lag_seconds()).alias("mean_lag_s"),
        F.max(_lag_seconds()).alias("max_lag_s"),
    )
