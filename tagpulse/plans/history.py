"""Named jobs over the stored history of window counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.epoch import MICROS_PER_SECOND, floor_div
from tagpulse.operators import history as H
from tagpulse.operators import ranges as G
from tagpulse.operators import tokens as T
from tagpulse.operators import windows as W
from tagpulse.plans import common
from tagpulse.plans.feed import FEED_CTE, WINDOWED_TAG_COUNTS_SQL
from tagpulse.sources.sinks import append_history
from tagpulse.sources.workspace import new_run_dir

# The default inclusive range of the range jobs: 2024-04-12 12:00 to 14:00 UTC.
RANGE_START = 1712923200
RANGE_END = 1712930400

COMPACT_SCHEMA = "_id STRING, name STRING, count BIGINT, time BIGINT, dt DATE"

_RANGE = f"time IS NOT NULL AND time BETWEEN {RANGE_START} AND {RANGE_END}"

HISTORY_IN_RANGE_SQL = f"SELECT _id, name, count, time, timestamp FROM tag_history WHERE {_RANGE}"
RANGE_TOTALS_SQL = (
    f"SELECT name, coalesce(sum(count), 0)::BIGINT AS total FROM tag_history "
    f"WHERE {_RANGE} AND name IS NOT NULL GROUP BY name"
)
TOTALS_MAP_SQL = (
    "SELECT coalesce(map_from_entries(list({'k': name, 'v': total} ORDER BY name)), MAP {}) AS totals "
    "FROM (" + RANGE_TOTALS_SQL + ")"
)
BACKFILL_HISTORY_SQL = f"""
SELECT substr(word, 2) AS name, window_end AS time, total AS count FROM ({WINDOWED_TAG_COUNTS_SQL}) w
WHERE substr(word, 2) IN (SELECT topic FROM watchlist) AND NOT EXISTS (
  SELECT 1 FROM tag_history h
  WHERE h.name = substr(w.word, 2) AND h.count IS NOT NULL AND h.time >= w.window_end AND h.time < w.window_end + 60)"""
RANGE_TOTALS_MANY_SQL = (
    "WITH " + FEED_CTE.strip() + """,
requests AS (SELECT user_id, floor(min(ts_us) / 1000000)::BIGINT AS start, floor(max(ts_us) / 1000000)::BIGINT AS "end"
             FROM accepted WHERE user_id IS NOT NULL AND ts_us IS NOT NULL GROUP BY user_id)
SELECT user_id, start, "end", name, coalesce(sum(count), 0)::BIGINT AS total
FROM requests JOIN tag_history ON time BETWEEN start AND "end" WHERE name IS NOT NULL GROUP BY ALL"""
)
SUM_BY_NAME_SQL = (
    "SELECT name, coalesce(sum(count), 0)::BIGINT AS total, count(*) AS records "
    "FROM tag_history WHERE name IS NOT NULL GROUP BY name"
)
HOURLY_TAG_TOTALS_SQL = (
    "SELECT name, make_timestamp(floor(time / 3600)::BIGINT * 3600000000) AS hour_start, "
    "coalesce(sum(count), 0)::BIGINT AS total, count(*) AS records "
    "FROM tag_history WHERE time IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2"
)
DAILY_TAG_TOTALS_SQL = (
    "SELECT name, CAST(make_timestamp(floor(time / 86400)::BIGINT * 86400000000) AS DATE) AS dt, "
    "coalesce(sum(count), 0)::BIGINT AS total, count(*) AS records "
    "FROM tag_history WHERE time IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2"
)
RUNNING_TAG_TOTALS_SQL = """
SELECT name, time, total, sum(total) OVER (PARTITION BY name ORDER BY time)::BIGINT AS running_total
FROM (SELECT name, time, coalesce(sum(count), 0)::BIGINT AS total FROM tag_history
      WHERE time IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2)"""
DENSE_TAG_SERIES_SQL = f"""
SELECT w.topic AS name, e.window_end, coalesce(sum(h.count), 0)::BIGINT AS total
FROM watchlist w
CROSS JOIN (SELECT unnest(range({RANGE_START}, {RANGE_END} + 1, 10)) AS window_end) e
LEFT JOIN tag_history h ON h.name = w.topic AND h.time > e.window_end - 10 AND h.time <= e.window_end
GROUP BY 1, 2"""
COMPACT_HISTORY_SQL = """
SELECT _id, name, count, time,
       CASE WHEN time IS NOT NULL THEN CAST(make_timestamp(floor(time / 86400)::BIGINT * 86400000000) AS DATE)
            WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(timestamp AS DATE) END AS dt
FROM tag_history"""
HISTORY_REPLAY_DUPLICATES_SQL = """
SELECT name, count, time, count(*) AS copies, min(_id) AS first_id, max(_id) AS last_id
FROM tag_history WHERE name IS NOT NULL AND count IS NOT NULL AND time IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1"""
HISTORY_BAD_RECORDS_SQL = """
SELECT _id, CASE WHEN name IS NULL THEN 'no_name'
                 WHEN name NOT IN (SELECT topic FROM watchlist) THEN 'unwatched'
                 WHEN time IS NULL THEN 'no_time'
                 WHEN count IS NULL THEN 'no_count' END AS reason
FROM tag_history
WHERE name IS NULL OR name NOT IN (SELECT topic FROM watchlist) OR time IS NULL OR count IS NULL"""


def history_in_range(spark: SparkSession, root: str, start: int = RANGE_START, end: int = RANGE_END) -> DataFrame:
    """Stored records with ``start <= time <= end``."""
    return H.time_range_filter(common.tag_history(spark, root), start, end)


def range_totals(spark: SparkSession, root: str, start: int = RANGE_START, end: int = RANGE_END) -> DataFrame:
    """Each stored name's total count over an inclusive time range."""
    return H.range_totals(common.tag_history(spark, root), start, end)


def range_totals_many(spark: SparkSession, root: str) -> DataFrame:
    """For every author, each stored name's total over the time between their first and last post."""
    posts = common.accepted(spark, root).where("user_id IS NOT NULL AND ts_us IS NOT NULL")
    second = [floor_div(end("ts_us"), MICROS_PER_SECOND) for end in (F.min, F.max)]
    requests = posts.groupBy("user_id").agg(second[0].alias("start"), second[1].alias("end"))
    out = new_run_dir(spark, "range_totals_many")
    requests.write.parquet(f"{out}/requests")
    requests = spark.read.parquet(f"{out}/requests")
    levels = G.levels_for(requests)
    G.block_sums(common.tag_history(spark, root), levels).write.partitionBy("level").parquet(f"{out}/sums")
    return G.many_range_totals(requests, spark.read.schema(G.SUMS_SCHEMA).parquet(f"{out}/sums"), levels)


def totals_map(spark: SparkSession, root: str, start: int = RANGE_START, end: int = RANGE_END) -> DataFrame:
    """Range totals as one name-to-total map."""
    return H.totals_map(range_totals(spark, root, start, end))


def sum_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Total stored count and records per tag name over the whole history."""
    return H.sum_by_name(common.tag_history(spark, root))


def hourly_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored counts rolled up per tag name and UTC hour."""
    return H.hourly_tag_totals(common.tag_history(spark, root))


def daily_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored counts rolled up per tag name and UTC date."""
    return H.daily_tag_totals(common.tag_history(spark, root))


def running_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each tag name's cumulative stored count over time."""
    return H.running_tag_totals(common.tag_history(spark, root))


def dense_tag_series(spark: SparkSession, root: str, start: int = RANGE_START, end: int = RANGE_END) -> DataFrame:
    """A count for every watched name and window end in a range, zero-filled."""
    return H.dense_tag_series(common.tag_history(spark, root), common.watchlist(spark, root), start, end)


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the history into a store partitioned by UTC date and read it back.

    A date gets one file, or several where it is large. The store is written to a fresh
    folder and only becomes visible when Spark commits the job, so a reader
    never sees a half-written store.
    """
    out = f"{new_run_dir(spark, 'compact_history')}/store"
    records = H.compact_history(common.tag_history(spark, root))
    (
        records.hint("rebalance", "dt")
        .sortWithinPartitions("dt", "name", "time")
        .write.partitionBy("dt")
        .parquet(out)
    )
    return spark.read.schema(COMPACT_SCHEMA).parquet(out)


def backfill_history(spark: SparkSession, root: str) -> DataFrame:
    """Windows that the history lost, recounted from the feed and appended to a history store."""
    out = new_run_dir(spark, "backfill_history")
    wl = common.watchlist(spark, root)
    counts = W.windowed_tag_counts(T.watched_tokens(common.accepted(spark, root), wl))
    append_history(H.lost_windows(counts, common.tag_history(spark, root), wl), f"{out}/history")
    return spark.read.schema("name STRING, time BIGINT, count BIGINT, dt DATE").parquet(f"{out}/history").drop("dt")


def history_replay_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored records repeating one name, count and time."""
    return H.history_replay_duplicates(common.tag_history(spark, root))


def history_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Stored records a range query cannot use or that name no watched tag."""
    return H.history_bad_records(common.tag_history(spark, root), common.watchlist(spark, root))
