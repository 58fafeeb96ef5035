"""Named jobs over the landed post feed: posts, tokens, windows and lateness.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame. Jobs that must also persist something (a quarantine, a keyed
table, a line folder) write it under a fresh folder of the shared checkpoint
directory and return the table they wrote.

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import posts as P
from tagpulse.operators import tokens as T
from tagpulse.operators import windows as W
from tagpulse.plans import common
from tagpulse.sources import sinks
from tagpulse.sources.tables import FEED_LINES_SCHEMA
from tagpulse.sources.workspace import new_run_dir

# Feed lines labelled with a reject reason, and the accepted posts with fields.
FEED_CTE = r"""
parsed AS (
  SELECT value, landed_at, source_file,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM feed_lines
),
labelled AS (
  SELECT value, landed_at, source_file, j,
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.text') IS NULL THEN 'no_text'
              WHEN json_type(j, '$.text') <> 'VARCHAR' THEN 'not_string' END AS reason
  FROM parsed
),
accepted AS (
  SELECT row_number() OVER () AS rid,
         CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS post_id,
         CASE WHEN json_type(j, '$.ts_us') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.ts_us') AS BIGINT) END AS ts_us,
         CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) END AS user_id,
         CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
         json_extract_string(j, '$.text') AS text,
         value, landed_at
  FROM labelled WHERE reason IS NULL
),
tokens AS (
  SELECT rid, post_id, ts_us, user_id, lang, landed_at,
         unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS position
  FROM (SELECT *, list_filter(string_split_regex(text, '[ \r\n]'), lambda x: x <> '') AS toks FROM accepted)
),
watched AS (
  SELECT *, upper(word) AS folded FROM tokens
  WHERE starts_with(word, '#') AND upper(word) IN (SELECT upper(tag) FROM watchlist)
)"""


def _with(body: str) -> str:
    return "WITH " + FEED_CTE.strip() + "\n" + body


ACCEPTED_POSTS_SQL = _with("SELECT post_id, ts_us, user_id, lang, text, landed_at FROM accepted")
REJECTED_POSTS_SQL = _with("SELECT value, landed_at, source_file, reason FROM labelled WHERE reason IS NOT NULL")
DEDUPE_POSTS_SQL = _with(
    """SELECT post_id, arg_min(ts_us, (landed_at, value)) AS ts_us, arg_min(text, (landed_at, value)) AS text,
       min(landed_at) AS landed_at, count(*) AS deliveries
FROM accepted WHERE post_id IS NOT NULL GROUP BY post_id"""
)
TOKEN_VIEW_SQL = _with("SELECT post_id, ts_us, CAST(position AS INTEGER) AS position, word FROM tokens")
WORD_COUNTS_SQL = _with(
    """SELECT word, total, row_number() OVER (ORDER BY total DESC, word) AS rank
FROM (SELECT word, count(*) AS total FROM tokens GROUP BY word)"""
)
HASHTAG_TOKENS_SQL = _with(
    "SELECT post_id, ts_us, CAST(position AS INTEGER) AS position, word FROM tokens WHERE starts_with(word, '#')"
)
WATCHED_TOKENS_SQL = _with(
    "SELECT post_id, ts_us, CAST(position AS INTEGER) AS position, word, folded FROM watched"
)
PURGE_DELETED_POSTS_SQL = _with(
    """, ids AS (
  SELECT value, landed_at, source_file,
         CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.delete.status.id') AS BIGINT) END AS deleted
  FROM parsed
)
SELECT value, landed_at, source_file FROM ids
WHERE id IS NULL OR id NOT IN (SELECT deleted FROM ids WHERE deleted IS NOT NULL)"""
)
POST_TIME_WINDOWS_SQL = _with(
    """SELECT post_id, ts_us, floor(ts_us / 10000000)::BIGINT * 10 AS window_start,
       floor(ts_us / 10000000)::BIGINT * 10 + 10 AS window_end
FROM accepted WHERE ts_us IS NOT NULL"""
)
LATE_POSTS_SQL = _with(
    """SELECT post_id, ts_us, landed_at, window_end, (epoch_us(landed_at) - ts_us) / 1e6 AS lag_seconds
FROM (SELECT *, floor(ts_us / 10000000)::BIGINT * 10 + 10 AS window_end FROM accepted WHERE ts_us IS NOT NULL)
WHERE epoch_us(landed_at) > (window_end + 10) * 1000000"""
)
ARRIVAL_LAG_BY_HOUR_SQL = _with(
    """SELECT make_timestamp(floor(ts_us / 3600000000)::BIGINT * 3600000000) AS hour_start,
       count(*) AS posts,
       count(*) FILTER (WHERE epoch_us(landed_at) > (floor(ts_us / 10000000)::BIGINT * 10 + 20) * 1000000) AS late_posts,
       avg((epoch_us(landed_at) - ts_us) / 1e6) AS mean_lag_s,
       max((epoch_us(landed_at) - ts_us) / 1e6) AS max_lag_s
FROM accepted WHERE ts_us IS NOT NULL GROUP BY 1"""
)
WINDOWED_TAG_COUNTS_SQL = _with(
    """SELECT floor(ts_us / 10000000)::BIGINT * 10 AS window_start, floor(ts_us / 10000000)::BIGINT * 10 + 10 AS window_end,
       word, count(*) AS total
FROM watched WHERE ts_us IS NOT NULL GROUP BY 1, 2, 3"""
)
WINDOWED_TAG_COUNTS_FOLDED_SQL = _with(
    """SELECT floor(ts_us / 10000000)::BIGINT * 10 AS window_start, floor(ts_us / 10000000)::BIGINT * 10 + 10 AS window_end,
       folded AS word, count(*) AS total
FROM watched WHERE ts_us IS NOT NULL GROUP BY 1, 2, 3"""
)
WATCHED_TAG_TOTALS_SQL = _with("SELECT word, count(*) AS total FROM watched GROUP BY word")
WINDOW_COUNTS_ORDERED_SQL = _with(
    """SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY total DESC, word) AS INTEGER) AS rank
FROM (SELECT floor(ts_us / 10000000)::BIGINT * 10 AS window_start, floor(ts_us / 10000000)::BIGINT * 10 + 10 AS window_end,
             word, count(*) AS total FROM watched WHERE ts_us IS NOT NULL GROUP BY 1, 2, 3)"""
)
WINDOW_PREVIEW_SQL = (
    "SELECT * FROM (" + WINDOW_COUNTS_ORDERED_SQL + ") WHERE rank <= 20"
)
DISTINCT_POSTS_PER_TAG_SQL = _with(
    """SELECT floor(ts_us / 10000000)::BIGINT * 10 AS window_start, folded AS tag,
       count(DISTINCT post_id) AS posts, count(*) AS occurrences
FROM watched WHERE ts_us IS NOT NULL AND post_id IS NOT NULL GROUP BY 1, 2"""
)
TAG_SHARE_PER_WINDOW_SQL = _with(
    """SELECT window_start, word, total, total / sum(total) OVER (PARTITION BY window_start) AS share
FROM (SELECT floor(ts_us / 10000000)::BIGINT * 10 AS window_start, folded AS word, count(*) AS total
      FROM watched WHERE ts_us IS NOT NULL GROUP BY 1, 2)"""
)
INGEST_FEED_SQL = _with(
    """SELECT post_id, ts_us, text, landed_at FROM accepted
WHERE EXISTS (SELECT 1 FROM watchlist w WHERE contains(upper(accepted.text), upper(w.track_term)))"""
)


REJECTED_SCHEMA = "value STRING, landed_at TIMESTAMP, source_file STRING, reason STRING"
DEDUPED_SCHEMA = "post_id BIGINT, ts_us BIGINT, text STRING, landed_at TIMESTAMP, deliveries BIGINT"


def accepted_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every valid feed line as a post row."""
    return common.accepted(spark, root)


def rejected_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every invalid feed line with its reason, written to a quarantine table."""
    out = new_run_dir(spark, "rejected_posts")
    sinks.write_quarantine(P.rejected_posts(common.feed(spark, root)), f"{out}/quarantine")
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{out}/quarantine")


def dedupe_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id, written as a table clustered by post id."""
    out = new_run_dir(spark, "dedupe_posts")
    sinks.write_keyed(P.dedupe_posts(common.feed(spark, root)), f"{out}/posts", "post_id")
    return spark.read.schema(DEDUPED_SCHEMA).parquet(f"{out}/posts")


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """Tracked posts of the feed; rejected lines are set apart and tracked text is written as lines.

    The feed is parsed once: the labelled lines are written in one job to a
    staging table partitioned by outcome (tracked or rejected; untracked posts
    are not kept). Its rejected partition is the quarantine; the tracked one
    is returned and gives the line folder.
    """
    wl = common.watchlist(spark, root)
    out = new_run_dir(spark, "ingest_feed")
    P.staged_feed(common.feed(spark, root), wl).write.partitionBy("outcome").parquet(f"{out}/staged")
    stored = spark.read.schema(P.STAGED_SCHEMA).parquet(f"{out}/staged")
    tracked = stored.where(F.col("outcome") == "tracked").select("post_id", "ts_us", "text", "landed_at")
    sinks.write_lines(tracked, f"{out}/lines")
    return tracked


def purge_deleted_posts(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed without deleted posts, written as a table."""
    out = new_run_dir(spark, "purge_deleted_posts")
    feed = common.feed(spark, root)
    P.deleted_posts(feed).distinct().write.parquet(f"{out}/deleted_posts")
    deleted = spark.read.schema("post_id BIGINT").parquet(f"{out}/deleted_posts")
    P.purge_deleted(feed, deleted).write.parquet(f"{out}/feed_lines")
    return spark.read.schema(FEED_LINES_SCHEMA).parquet(f"{out}/feed_lines")


def token_view(spark: SparkSession, root: str) -> DataFrame:
    """Every token occurrence of every accepted post, also registered as the SQL view ``words``."""
    return T.token_view(common.accepted(spark, root), name="words")


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct token, ranked from the most frequent down."""
    return T.word_counts(T.tokenize(common.accepted(spark, root)))


def hashtag_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token that starts with '#', the bare '#' included."""
    return T.hashtag_tokens(T.tokenize(common.accepted(spark, root)))


def watched_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of watched tags, each spelling kept, with its upper-case form."""
    return T.watched_tokens(common.accepted(spark, root), common.watchlist(spark, root))


def post_time_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every post with an event time and its 10-second window."""
    return W.post_time_windows(common.accepted(spark, root))


def late_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that landed more than 10 seconds after their window closed."""
    return W.late_posts(common.accepted(spark, root))


def arrival_lag_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per event hour: posts, late posts, mean and largest arrival lag."""
    return W.arrival_lag_by_hour(common.accepted(spark, root))


def _watched(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    return T.watched_tokens(common.accepted(spark, root), common.watchlist(spark, root), keep=keep)


def windowed_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: occurrences of each watched spelling per 10-second event-time window."""
    return W.windowed_tag_counts(_watched(spark, root))


def windowed_tag_counts_folded(spark: SparkSession, root: str) -> DataFrame:
    """Watched tag counts per 10-second event-time window with case folded."""
    return W.windowed_tag_counts(_watched(spark, root), fold_case=True)


def watched_tag_totals(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each watched spelling over the whole feed."""
    return W.watched_tag_totals(_watched(spark, root))


def window_counts_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Each window's watched counts ranked from the highest down."""
    return W.window_counts_ordered(W.windowed_tag_counts(_watched(spark, root)))


def window_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 ranked counts of each window."""
    return W.window_preview(W.window_counts_ordered(W.windowed_tag_counts(_watched(spark, root))))


def distinct_posts_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per window and tag: occurrences and the distinct posts carrying them."""
    return W.distinct_posts_per_tag(_watched(spark, root))


def tag_share_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's share of the watched occurrences in its window."""
    return W.tag_share_per_window(W.windowed_tag_counts(_watched(spark, root), fold_case=True))
