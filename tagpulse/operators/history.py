"""The stored time series of window counts: range queries, rollups and upkeep.

History records are ``(name, count, time)`` with ``time`` in epoch seconds.
A store written by this package is partitioned by ``dt``, the UTC date of
``time``; range filters then add a ``dt`` predicate with literal bounds, so
whole days outside the range are never listed or read.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.epoch import SECONDS_PER_DAY, floor_div, hour_of_seconds, utc_date, window_end_for_time
from tagpulse.sources.watchlist import Watchlist

_EPOCH = _dt.date(1970, 1, 1)
_MIN_DAY = (_dt.date(1, 1, 1) - _EPOCH).days
_MAX_DAY = (_dt.date(9999, 12, 31) - _EPOCH).days


def _zero() -> F.Column:
    return F.lit(0).cast("bigint")


def _date_bound(seconds: int) -> _dt.date:
    """UTC date of an epoch second, clamped to the range a DATE can hold."""
    day = min(max(seconds // SECONDS_PER_DAY, _MIN_DAY), _MAX_DAY)
    return _EPOCH + _dt.timedelta(days=day)


def time_range_filter(history: DataFrame, start: int, end: int) -> DataFrame:
    """Records with ``start <= time <= end``, both bounds inclusive.

    ``time`` is compared as BIGINT, so bounds up to 10^14 and beyond are fine;
    ``start > end`` keeps nothing. A ``dt`` column, when present, gets the
    matching date bounds so the scan prunes partitions; records whose time
    has no date, such as one in microseconds, lie in the partition without one,
    which is read only for bounds beyond all dates.
    """
    cond = F.col("time").isNotNull() & (F.col("time") >= F.lit(start)) & (F.col("time") <= F.lit(end))
    if "dt" in history.columns and start <= end:
        in_days = F.col("dt").between(F.lit(_date_bound(start)), F.lit(_date_bound(end)))
        beyond = start // SECONDS_PER_DAY < _MIN_DAY or end // SECONDS_PER_DAY > _MAX_DAY
        cond = cond & (in_days | F.col("dt").isNull() if beyond else in_days)
    return history.where(cond)


def sum_count() -> F.Column:
    """Sum of ``count`` where a NULL adds nothing and no value gives 0."""
    return F.coalesce(F.sum("count"), _zero())


def range_totals(history: DataFrame, start: int, end: int) -> DataFrame:
    """Total count per name over the records in ``[start, end]``."""
    in_range = time_range_filter(history, start, end).where(F.col("name").isNotNull())
    return in_range.groupBy("name").agg(sum_count().alias("total"))


def totals_map(totals: DataFrame) -> DataFrame:
    """Range totals as one ``name -> total`` map; no rows gives an empty map.

    The input has one row per name, so the single output row is bounded by
    the number of distinct names, not by the history.
    """
    entries = F.sort_array(F.collect_list(F.struct("name", "total")))
    return totals.agg(F.map_from_entries(entries).alias("totals"))


def lost_windows(counts: DataFrame, history: DataFrame, watchlist: Watchlist, within: int = 60) -> DataFrame:
    """History records for the 10-second windows in ``counts`` that ``history`` lacks.

    A stored record carries its window's end or a moment up to ``within``
    seconds later, so it accounts for each window end in that span.
    """
    expected = counts.select(
        F.substr("word", F.lit(2)).alias("name"), F.col("window_end").alias("time"), F.col("total").alias("count")
    ).where(F.col("name").isin(watchlist.topic_list))
    # Times beyond these are no seconds of any window.
    stored = history.where("name IS NOT NULL AND count IS NOT NULL AND time BETWEEN -10000000000000 AND 10000000000000")
    last = floor_div(F.col("time"), 10) * 10
    ends = stored.select("name", F.explode(F.sequence(last - (within - 10), last, F.lit(10))).alias("time")).distinct()
    return expected.join(ends, ["name", "time"], "left_anti").select("name", "time", "count")


def sum_by_name(history: DataFrame) -> DataFrame:
    """Total count and record count per name over the whole history."""
    return history.where(F.col("name").isNotNull()).groupBy("name").agg(
        sum_count().alias("total"), F.count(F.lit(1)).alias("records")
    )


def _timed(history: DataFrame) -> DataFrame:
    return history.where(F.col("time").isNotNull() & F.col("name").isNotNull())


def hourly_tag_totals(history: DataFrame) -> DataFrame:
    """Per name and UTC hour of ``time``: summed count and records."""
    return _timed(history).groupBy("name", hour_of_seconds(F.col("time")).alias("hour_start")).agg(
        sum_count().alias("total"), F.count(F.lit(1)).alias("records")
    )


def daily_tag_totals(history: DataFrame) -> DataFrame:
    """Per name and UTC date of ``time``: summed count and records."""
    return _timed(history).groupBy("name", utc_date(F.col("time")).alias("dt")).agg(
        sum_count().alias("total"), F.count(F.lit(1)).alias("records")
    )


def running_tag_totals(history: DataFrame) -> DataFrame:
    """Cumulative count per name at each distinct time.

    A prefix sum split in two levels so no name is sorted in one task: within
    each (name, day) a window gives the running sum of the day, and a small
    table of per-day totals (one row per name and day) gives each day's
    starting offset.
    """
    per_time = _timed(history).groupBy("name", "time").agg(sum_count().alias("total"))
    per_time = per_time.withColumn("_day", floor_div(F.col("time"), SECONDS_PER_DAY))
    in_day = Window.partitionBy("name", "_day").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    within = per_time.withColumn("_within", F.sum("total").over(in_day))
    days = per_time.groupBy("name", "_day").agg(F.sum("total").alias("_day_total"))
    before = Window.partitionBy("name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("name", "_day", F.coalesce(F.sum("_day_total").over(before), _zero()).alias("_offset"))
    joined = within.join(offsets, ["name", "_day"])
    return joined.select("name", "time", "total", (F.col("_offset") + F.col("_within")).alias("running_total"))


def dense_tag_series(history: DataFrame, watchlist: Watchlist, start: int, end: int, step: int = 10) -> DataFrame:
    """A count for every watched name and every window end in ``[start, end]``, zero-filled.

    A record at ``time`` belongs to the window end ``e`` with ``e - step <
    time <= e``. The grid of window ends is a distributed ``range``; each of
    its rows fans out to the watched names, a bounded literal array.
    """
    spark = history.sparkSession
    names = watchlist.topic_list
    stored = (
        history.where(F.col("time").isNotNull() & F.col("name").isin(names))
        .where((F.col("time") > F.lit(start - step)) & (F.col("time") <= F.lit(end)))
        .groupBy("name", window_end_for_time(F.col("time"), step).alias("window_end"))
        .agg(sum_count().alias("total"))
    )
    if start > end or not names:
        return spark.createDataFrame([], "name STRING, window_end BIGINT, total BIGINT")
    grid = spark.range(start, end + 1, step).select(
        F.explode(F.array(*[F.lit(n) for n in names])).alias("name"), F.col("id").alias("window_end")
    )
    return grid.join(stored, ["name", "window_end"], "left").select(
        "name", "window_end", F.coalesce(F.col("total"), _zero()).alias("total")
    )


def history_date(history: DataFrame) -> F.Column:
    """UTC date of ``time``, or the legacy ``timestamp`` date when ``time`` is NULL."""
    legacy = F.when(
        F.col("timestamp").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.to_date(F.try_to_timestamp(F.col("timestamp"), F.lit("yyyy-MM-dd"))),
    )
    return F.when(F.col("time").isNotNull(), utc_date(F.col("time"))).otherwise(legacy)


def compact_history(history: DataFrame) -> DataFrame:
    """History records with their ``dt`` partition value, in the store's fixed schema."""
    return history.select(
        F.col("_id").cast("string"), F.col("name").cast("string"), F.col("count").cast("bigint"),
        F.col("time").cast("bigint"), history_date(history).alias("dt"),
    )


def history_replay_duplicates(history: DataFrame) -> DataFrame:
    """Groups of records repeating one ``(name, count, time)``, with their first and last id."""
    complete = history.where(F.col("name").isNotNull() & F.col("count").isNotNull() & F.col("time").isNotNull())
    groups = complete.groupBy("name", "count", "time").agg(
        F.count(F.lit(1)).alias("copies"), F.min("_id").alias("first_id"), F.max("_id").alias("last_id")
    )
    return groups.where(F.col("copies") > 1)


def history_bad_records(history: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Records a range query cannot use or that name no watched tag, with the first reason."""
    reason = (
        F.when(F.col("name").isNull(), F.lit("no_name"))
        .when(~F.col("name").isin(watchlist.topic_list), F.lit("unwatched"))
        .when(F.col("time").isNull(), F.lit("no_time"))
        .when(F.col("count").isNull(), F.lit("no_count"))
    )
    return history.select("_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def reconcile(log_counts: DataFrame, history: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Compare per-window counts from the log with those stored, flagging disagreements."""
    stored = (
        history.where(F.col("name").isin(watchlist.topic_list) & F.col("time").isNotNull())
        .groupBy("name", "time")
        .agg(sum_count().alias("history_total"))
    )
    logged = log_counts.select("name", "time", F.col("count").alias("log_total"))
    joined = logged.join(stored, ["name", "time"], "full_outer")
    status = (
        F.when(F.col("history_total").isNull(), F.lit("log_only"))
        .when(F.col("log_total").isNull(), F.lit("history_only"))
        .when(F.col("log_total") == F.col("history_total"), F.lit("match"))
        .otherwise(F.lit("differ"))
    )
    return joined.select("name", "time", "log_total", "history_total", status.alias("status"))


def stage_totals_by_hour(feed_counts: DataFrame, log_counts: DataFrame, history: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Per watched topic and UTC hour, the counts each stage of the chain holds.

    ``feed_counts`` are exact-spelling window counts of the feed
    (``window_end``, ``word``, ``total``), ``log_counts`` the deduplicated
    per-window counts of the message log (``name``, ``time``, ``count``) and
    ``history`` the stored records. Every side is reduced to (name, hour)
    before the full outer join, so the join sees one row per topic and hour.
    Hours are those of the window end, matching how a window is stored.
    """
    topics = watchlist.topic_list

    feed = (
        feed_counts.select(F.substring("word", 2, 2_147_483_647).alias("name"), "window_end", "total")
        .where(F.col("name").isin(topics))
        .groupBy("name", hour_of_seconds(F.col("window_end")).alias("hour_start"))
        .agg(F.sum("total").alias("feed_total"))
    )
    logged = (
        log_counts.groupBy("name", hour_of_seconds(F.col("time")).alias("hour_start")).agg(F.sum("count").alias("log_total"))
    )
    stored = (
        history.where(F.col("name").isin(topics) & F.col("time").isNotNull())
        .groupBy("name", hour_of_seconds(F.col("time")).alias("hour_start"))
        .agg(sum_count().alias("history_total"))
    )
    joined = feed.join(logged, ["name", "hour_start"], "full_outer").join(stored, ["name", "hour_start"], "full_outer")
    return joined.select("name", "hour_start", "feed_total", "log_total", "history_total")
