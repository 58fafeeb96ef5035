"""Named streaming jobs: each reads its table folder as a file stream, runs until the
input is consumed, and returns what its sink holds.

Run with a processing-time trigger instead (see ``tagpulse.streaming.jobs``)
the same queries keep going as new files land, and resume from their
checkpoints after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import history as H
from tagpulse.plans import common
from tagpulse.plans.feed import FEED_CTE
from tagpulse.plans.history import RANGE_END, RANGE_START
from tagpulse.sources.tables import stream_table
from tagpulse.sources.workspace import new_run_dir
from tagpulse.streaming import jobs as S

COUNTS_SCHEMA = "window_start BIGINT, window_end BIGINT, word STRING, total BIGINT"
HISTORY_SCHEMA = "name STRING, count BIGINT, time BIGINT, partition INT, offset BIGINT, dt DATE"

_LIVE = r"""
WITH tokens AS (
  SELECT received_at, unnest(list_filter(string_split_regex(line, '[ \r\n]'), lambda x: x <> '')) AS word
  FROM relay_lines
)
SELECT floor(epoch_us(received_at) / 10000000)::BIGINT * 10 AS window_start,
       floor(epoch_us(received_at) / 10000000)::BIGINT * 10 + 10 AS window_end,
       {word} AS word, count(*) AS total
FROM tokens
WHERE starts_with(word, '#') AND upper(word) IN (SELECT upper(tag) FROM watchlist)
GROUP BY 1, 2, 3"""
LIVE_TAG_COUNTS_SQL = _LIVE.format(word="word")
LIVE_TAG_COUNTS_FOLDED_SQL = _LIVE.format(word="upper(word)")
LIVE_COUNTS_TO_HISTORY_SQL = f"""
SELECT word[2:] AS name, total AS count, window_end AS time
FROM ({LIVE_TAG_COUNTS_SQL})
WHERE word[2:] IN (SELECT topic FROM watchlist)"""

TAG_COUNTS_AFTER_DELETIONS_SQL = "WITH " + FEED_CTE.strip() + """,
deleted AS (SELECT DISTINCT TRY_CAST(json_extract_string(j, '$.delete.status.id') AS BIGINT) AS id FROM parsed
            WHERE json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')),
marked AS (SELECT *, coalesce(post_id IN (SELECT id FROM deleted WHERE id IS NOT NULL), false) AS gone FROM watched)
SELECT floor(ts_us / 10000000)::BIGINT * 10 AS window_start, floor(ts_us / 10000000)::BIGINT * 10 + 10 AS window_end, word,
       count(*) FILTER (WHERE NOT gone) AS total, count(*) FILTER (WHERE gone) AS withdrawn
FROM marked WHERE ts_us IS NOT NULL GROUP BY 1, 2, 3"""


def ingest_feed_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tracked posts of the feed read as a stream; quarantine and line folder written once per batch."""
    out = new_run_dir(spark, "ingest_feed_stream")
    feed = stream_table(spark, root, "feed_lines", max_files_per_trigger)
    for query in S.ingest_feed_stream(feed, common.watchlist(spark, root), out, f"{out}/checkpoint"):
        query.awaitTermination()
    return S.tracked_posts(spark, out)


def windowed_tag_counts_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Event-time window counts of the feed stream emitted once each window closes."""
    out = new_run_dir(spark, "windowed_tag_counts_stream")
    feed = stream_table(spark, root, "feed_lines", max_files_per_trigger)
    S.windowed_tag_counts_stream(feed, common.watchlist(spark, root), f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{out}/counts")


def _live(spark: SparkSession, root: str, fold_case: bool, job: str, max_files_per_trigger: int | None) -> DataFrame:
    out = new_run_dir(spark, job)
    lines = stream_table(spark, root, "relay_lines", max_files_per_trigger)
    query = S.live_tag_counts(lines, common.watchlist(spark, root), f"{out}/topics", f"{out}/checkpoint", fold_case)
    query.awaitTermination()
    return S.published_counts(spark, f"{out}/topics")


def live_tag_counts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrival-window counts of the line stream, published to one topic per spelling."""
    return _live(spark, root, False, "live_tag_counts", max_files_per_trigger)


def live_tag_counts_folded(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrival-window counts of the line stream with case folded, one topic per tag."""
    return _live(spark, root, True, "live_tag_counts_folded", max_files_per_trigger)


def live_counts_to_history(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrival-window counts of the line stream, published and stored, so range totals cover the latest lines."""
    out = new_run_dir(spark, "live_counts_to_history")
    lines = stream_table(spark, root, "relay_lines", max_files_per_trigger)
    S.live_tag_counts(
        lines, common.watchlist(spark, root), f"{out}/topics", f"{out}/checkpoint", history=f"{out}/history"
    ).awaitTermination()
    return spark.read.schema(S.LIVE_HISTORY_SCHEMA).parquet(f"{out}/history").select("name", "count", "time")


def tag_counts_after_deletions(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Event-time window counts of the feed stream with the mentions of deleted posts taken back."""
    out = new_run_dir(spark, "tag_counts_after_deletions")
    feed = stream_table(spark, root, "feed_lines", max_files_per_trigger)
    S.tag_counts_after_deletions(feed, common.watchlist(spark, root), f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    counts = spark.read.schema(S.CORRECTED_SCHEMA).parquet(f"{out}/counts")
    return counts.select((F.col("window_end") - 10).alias("window_start"), "window_end", "word", "total", "withdrawn")


def per_batch_tag_counts(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watched spelling counts of each micro-batch of the line stream alone."""
    out = new_run_dir(spark, "per_batch_tag_counts")
    lines = stream_table(spark, root, "relay_lines", max_files_per_trigger)
    S.per_batch_tag_counts(lines, common.watchlist(spark, root), f"{out}/counts", f"{out}/checkpoint").awaitTermination()
    return S.batch_counts(spark, f"{out}/counts")


def archive_counts_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """History records of the subscribed topics, archived from the log read as a stream."""
    out = new_run_dir(spark, "archive_counts_stream")
    log = stream_table(spark, root, "topic_log", max_files_per_trigger)
    queries = S.archive_counts_stream(
        log, common.watchlist(spark, root), f"{out}/history", f"{out}/rejects", f"{out}/checkpoint"
    )
    for query in queries:
        query.awaitTermination()
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/history").drop("dt")


def feed_to_totals_stream(
    spark: SparkSession,
    root: str,
    start: int = RANGE_START,
    end: int = RANGE_END,
    fold_case: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The whole chain as a stream into the topic log and the stored history, then the range query over the latter.

    Every window is stored with its full count, late posts and the last
    windows included, so any range agrees with ``chain.feed_to_totals``.
    """
    out = new_run_dir(spark, "feed_to_totals_stream")
    feed = stream_table(spark, root, "feed_lines", max_files_per_trigger)
    S.feed_tag_counts(
        feed, common.watchlist(spark, root), f"{out}/topics", f"{out}/checkpoint", fold_case, history=f"{out}/history"
    ).awaitTermination()
    return H.range_totals(spark.read.schema(S.LIVE_HISTORY_SCHEMA).parquet(f"{out}/history"), start, end)
