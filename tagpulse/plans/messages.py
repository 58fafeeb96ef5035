"""Named jobs over the topic log: subscribing, decoding, deduplicating, archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators import history as H
from tagpulse.operators import messages as M
from tagpulse.operators import tokens as T
from tagpulse.operators import windows as W
from tagpulse.plans import common
from tagpulse.plans.feed import FEED_CTE
from tagpulse.sources import sinks
from tagpulse.sources.merge import merge_by_key
from tagpulse.sources.workspace import new_run_dir

HISTORY_STORE_SCHEMA = "name STRING, count BIGINT, time BIGINT, partition INT, offset BIGINT, dt DATE"
REJECTS_SCHEMA = "topic STRING, partition INT, offset BIGINT, value BINARY, reason STRING"
MERGED_SCHEMA = "name STRING, time BIGINT, count BIGINT, dt DATE"

# Distinct messages of the log with value and key decoded as trimmed, signed 64-bit integers.
DECODED_CTE = r"""
distinct_log AS (
  SELECT topic, partition, "offset", any_value(key) AS key, any_value(value) AS value,
         any_value(published_at) AS published_at
  FROM topic_log GROUP BY topic, partition, "offset"
),
decoded AS (
  SELECT topic, partition, "offset", key, value, published_at,
         regexp_replace(CAST(value AS VARCHAR), '^\s+|\s+$', '', 'g') AS vtext,
         regexp_replace(CAST(key AS VARCHAR), '^\s+|\s+$', '', 'g') AS ktext
  FROM distinct_log
),
numbers AS (
  SELECT *,
         CASE WHEN regexp_full_match(vtext, '[+-]?[0-9]+') THEN TRY_CAST(vtext AS BIGINT) END AS count,
         CASE WHEN regexp_full_match(ktext, '[+-]?[0-9]+') THEN TRY_CAST(ktext AS BIGINT) END AS key_time
  FROM decoded
),
deduped AS (
  SELECT topic, partition, min("offset") AS "offset", key_time,
         arg_min(count, "offset") AS count, arg_min(published_at, "offset") AS published_at, count(*) AS copies
  FROM numbers WHERE key_time IS NOT NULL GROUP BY topic, partition, key_time
  UNION ALL
  SELECT topic, partition, "offset", key_time, count, published_at, 1 AS copies
  FROM numbers WHERE key_time IS NULL
),
log_counts AS (
  SELECT topic AS name, key_time AS time, sum(count)::BIGINT AS count
  FROM deduped
  WHERE topic IN (SELECT topic FROM watchlist) AND count IS NOT NULL AND key_time IS NOT NULL
  GROUP BY 1, 2
)"""


def _with(body: str) -> str:
    return "WITH " + DECODED_CTE.strip() + "\n" + body


SUBSCRIBE_TOPICS_SQL = (
    "SELECT topic, partition, \"offset\", key, value, published_at FROM topic_log "
    "WHERE topic IN (SELECT topic FROM watchlist)"
)
DECODE_MESSAGES_SQL = _with('SELECT topic, partition, "offset", count, key_time, published_at FROM numbers')
REJECTED_MESSAGES_SQL = _with(
    """SELECT topic, partition, "offset", value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN regexp_full_match(vtext, '[+-]?[0-9]+') THEN 'out_of_range'
            ELSE 'not_integer' END AS reason
FROM numbers WHERE count IS NULL AND topic IN (SELECT topic FROM watchlist)"""
)
DEDUPE_MESSAGES_SQL = _with('SELECT topic, partition, "offset", key_time, count, published_at, copies FROM deduped')
UPSERT_WINDOW_COUNTS_SQL = _with("SELECT name, time, count FROM log_counts")
UNSUBSCRIBED_TOPIC_COUNTS_SQL = _with(
    """SELECT topic,
       max(CASE WHEN upper(topic) IN (SELECT topic FROM watchlist) THEN upper(topic) END) AS folded_name,
       count(*) AS messages, coalesce(sum(count), 0)::BIGINT AS total
FROM numbers WHERE topic NOT IN (SELECT topic FROM watchlist) GROUP BY topic"""
)
MESSAGE_PUBLISH_LAG_SQL = _with(
    """SELECT topic, count(*) AS messages, avg(epoch_us(published_at) / 1e6 - key_time) AS mean_lag_s,
       max(epoch_us(published_at) / 1e6 - key_time) AS max_lag_s,
       count(*) FILTER (WHERE epoch_us(published_at) / 1e6 - key_time > 60) AS late
FROM numbers WHERE key_time IS NOT NULL GROUP BY topic"""
)
OFFSET_GAPS_SQL = """
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM (SELECT topic, partition, "offset", lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_log WHERE "offset" IS NOT NULL))
WHERE "offset" - prev > 1"""
RECONCILE_LOG_AND_HISTORY_SQL = _with(
    """, stored AS (
  SELECT name, time, coalesce(sum(count), 0)::BIGINT AS history_total FROM tag_history
  WHERE name IN (SELECT topic FROM watchlist) AND time IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(l.name, s.name) AS name, coalesce(l.time, s.time) AS time, l.count AS log_total, s.history_total,
       CASE WHEN s.history_total IS NULL THEN 'log_only' WHEN l.count IS NULL THEN 'history_only'
            WHEN l.count = s.history_total THEN 'match' ELSE 'differ' END AS status
FROM log_counts l FULL OUTER JOIN stored s ON l.name = s.name AND l.time = s.time"""
)


ENCODE_MESSAGES_SQL = "WITH " + FEED_CTE.strip() + """
SELECT substr(word, 2) AS topic, encode(CAST(window_end AS VARCHAR)) AS key, encode(CAST(total AS VARCHAR)) AS value
FROM (SELECT floor(ts_us / 10000000)::BIGINT * 10 + 10 AS window_end, word, count(*) AS total
      FROM watched WHERE ts_us IS NOT NULL GROUP BY 1, 2)"""


STAGE_TOTALS_BY_HOUR_SQL = (
    "WITH "
    + DECODED_CTE.strip()
    + ",\n"
    + FEED_CTE.strip()
    + """, feed_counts AS (
  SELECT substr(word, 2) AS name,
         make_timestamp(((floor(ts_us / 10000000)::BIGINT * 10 + 10) // 3600) * 3600000000) AS hour_start,
         count(*) AS feed_total
  FROM watched WHERE ts_us IS NOT NULL AND substr(word, 2) IN (SELECT topic FROM watchlist)
  GROUP BY 1, 2
), log_hours AS (
  SELECT name, make_timestamp((time // 3600) * 3600000000) AS hour_start, sum(count)::BIGINT AS log_total
  FROM log_counts GROUP BY 1, 2
), stored AS (
  SELECT name, make_timestamp((time // 3600) * 3600000000) AS hour_start, coalesce(sum(count), 0)::BIGINT AS history_total
  FROM tag_history WHERE name IN (SELECT topic FROM watchlist) AND time IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(f.name, l.name, s.name) AS name, coalesce(f.hour_start, l.hour_start, s.hour_start) AS hour_start,
       f.feed_total, l.log_total, s.history_total
FROM feed_counts f
FULL OUTER JOIN log_hours l ON f.name = l.name AND f.hour_start = l.hour_start
FULL OUTER JOIN stored s ON coalesce(f.name, l.name) = s.name AND coalesce(f.hour_start, l.hour_start) = s.hour_start"""
)


def subscribe_topics(spark: SparkSession, root: str) -> DataFrame:
    """Log rows of the watched topics, names matched exactly, repeats kept."""
    return M.subscribe(common.topic_log(spark, root), common.watchlist(spark, root))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct message with its count and window time decoded."""
    return M.decode_messages(common.topic_log(spark, root))


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable subscribed messages, written to a reject table."""
    out = new_run_dir(spark, "rejected_messages")
    rejects = M.rejected_messages(common.topic_log(spark, root), common.watchlist(spark, root))
    sinks.write_quarantine(rejects, f"{out}/rejects")
    return spark.read.schema(REJECTS_SCHEMA).parquet(f"{out}/rejects")


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """One message per topic, partition and window key; producer retries dropped."""
    return M.dedupe_messages(M.decode_messages(common.topic_log(spark, root)))


def upsert_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Merge per-window counts from the deduplicated log into a history keyed by (name, time)."""
    wl = common.watchlist(spark, root)
    counts = M.window_counts_from_log(M.dedupe_messages(M.decode_messages(common.topic_log(spark, root))), wl)
    table = f"{new_run_dir(spark, 'upsert_window_counts')}/history"
    merge_by_key(counts, table, ["name", "time"], MERGED_SCHEMA)
    return spark.read.schema(MERGED_SCHEMA).parquet(table).select("name", "time", "count")


def unsubscribed_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts published to topics the store never reads."""
    return M.unsubscribed_topic_counts(M.decode_messages(common.topic_log(spark, root)), common.watchlist(spark, root))


def message_publish_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: how long after the window closed its messages were published."""
    return M.message_publish_lag(M.decode_messages(common.topic_log(spark, root)))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets in each topic partition."""
    return M.offset_gaps(common.topic_log(spark, root))


def _archive(spark: SparkSession, root: str, fold_case: bool, job: str) -> DataFrame:
    wl = common.watchlist(spark, root)
    log = common.topic_log(spark, root)
    out = new_run_dir(spark, job)
    sinks.write_quarantine(M.archive_rejects(log, wl, fold_case), f"{out}/rejects")
    sinks.append_history(M.archive_counts(log, wl, fold_case), f"{out}/history")
    return spark.read.schema(HISTORY_STORE_SCHEMA).parquet(f"{out}/history").drop("dt")


def archive_counts(spark: SparkSession, root: str) -> DataFrame:
    """Store the subscribed topics' count messages as history records, rejects set aside."""
    return _archive(spark, root, False, "archive_counts")


def archive_counts_folded(spark: SparkSession, root: str) -> DataFrame:
    """Store every spelling of a watched topic under its upper-case name."""
    return _archive(spark, root, True, "archive_counts_folded")


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Window counts of the feed as count messages."""
    posts = common.accepted(spark, root)
    counts = W.windowed_tag_counts(T.watched_tokens(posts, common.watchlist(spark, root)))
    return M.encode_messages(counts)


def stage_totals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per watched topic and hour: feed mentions, logged counts and stored counts side by side."""
    wl = common.watchlist(spark, root)
    feed_counts = W.windowed_tag_counts(T.watched_tokens(common.accepted(spark, root), wl))
    log_counts = M.window_counts_from_log(M.dedupe_messages(M.decode_messages(common.topic_log(spark, root))), wl)
    return H.stage_totals_by_hour(feed_counts, log_counts, common.tag_history(spark, root), wl)


def reconcile_log_and_history(spark: SparkSession, root: str) -> DataFrame:
    """Per (name, time): the log's deduplicated count against the stored total."""
    wl = common.watchlist(spark, root)
    counts = M.window_counts_from_log(M.dedupe_messages(M.decode_messages(common.topic_log(spark, root))), wl)
    return H.reconcile(counts, common.tag_history(spark, root), wl)

