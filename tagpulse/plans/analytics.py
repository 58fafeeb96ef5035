"""Named analysis jobs: authors, languages, spellings, hashtag trends, the co-mention graph,
approximate summaries and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import token_array
from tagpulse.operators import approx as A
from tagpulse.operators import audience as U
from tagpulse.operators import cooccurrence as C
from tagpulse.operators import insights as I
from tagpulse.operators import relay as Y
from tagpulse.operators import tokens as T
from tagpulse.operators import track_list as K
from tagpulse.operators import trends as R
from tagpulse.operators import windows as W
from tagpulse.operators.ranking import global_rank
from tagpulse.plans import common
from tagpulse.plans.feed import FEED_CTE
from tagpulse.sources.workspace import new_run_dir

# Start of the hourly trend span (2024-04-12 00:00 UTC) and its length in hours.
TREND_SPAN_START = 1712880000
TREND_SPAN_HOURS = 72


def _with(body: str) -> str:
    return "WITH " + FEED_CTE.strip() + ",\n" + body


_HASHTAGS = """hashtags AS (
  SELECT rid, post_id, ts_us, upper(word) AS hashtag FROM tokens WHERE starts_with(word, '#') AND word <> '#'
)"""

AUTHOR_TAG_COUNTS_SQL = _with(
    """agg AS (SELECT user_id, folded AS tag, count(*) AS occurrences, count(DISTINCT post_id) AS posts
        FROM watched WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM agg"""
)
TOP_AUTHORS_PER_TAG_SQL = _with(
    """agg AS (SELECT user_id, folded AS tag, count(*) AS occurrences FROM watched WHERE user_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY occurrences DESC, user_id) AS rank,
                  occurrences / sum(occurrences) OVER (PARTITION BY tag) AS share FROM agg)
SELECT tag, CAST(rank AS INTEGER) AS rank, user_id, occurrences, share FROM ranked WHERE rank <= 10"""
)
LANG_TAG_COUNTS_SQL = _with(
    "agg AS (SELECT lang, folded AS tag, count(*) AS occurrences FROM watched GROUP BY 1, 2)\nSELECT * FROM agg"
)
ARRIVAL_VS_EVENT_WINDOW_SHIFT_SQL = _with(
    """agg AS (SELECT folded AS tag, count(*) AS occurrences,
               count(*) FILTER (WHERE floor(ts_us / 10000000) <> floor(epoch_us(landed_at) / 10000000)) AS shifted
        FROM watched WHERE ts_us IS NOT NULL GROUP BY 1)
SELECT tag, occurrences, shifted, shifted / occurrences AS share_shifted FROM agg"""
)
CASE_VARIANT_LOSS_SQL = _with(
    """agg AS (SELECT w.tag, count(*) AS mentions, count(*) FILTER (WHERE t.word = w.tag) AS exact,
               count(DISTINCT t.word) AS spellings
        FROM watched t JOIN watchlist w ON upper(w.tag) = t.folded GROUP BY 1)
SELECT tag, mentions, exact, mentions - exact AS lost, (mentions - exact) / mentions AS lost_share, spellings FROM agg"""
)
ALL_HASHTAG_COUNTS_SQL = _with(
    _HASHTAGS
    + """
SELECT make_timestamp(floor(ts_us / 3600000000)::BIGINT * 3600000000) AS hour_start, hashtag, count(*) AS total
FROM hashtags WHERE ts_us IS NOT NULL GROUP BY 1, 2"""
)
TOP_HASHTAGS_PER_HOUR_SQL = _with(
    _HASHTAGS
    + """,
hourly AS (SELECT make_timestamp(floor(ts_us / 3600000000)::BIGINT * 3600000000) AS hour_start, hashtag, count(*) AS total
           FROM hashtags WHERE ts_us IS NOT NULL GROUP BY 1, 2)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, hashtag, total
FROM (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY total DESC, hashtag) AS rank FROM hourly)
WHERE rank <= 10"""
)
TRENDING_HASHTAGS_SQL = _with(
    _HASHTAGS
    + """,
hourly AS (SELECT floor(ts_us / 3600000000)::BIGINT AS hour, hashtag, count(*) AS total
           FROM hashtags WHERE ts_us IS NOT NULL GROUP BY 1, 2),
grown AS (SELECT *, coalesce(sum(total) OVER (PARTITION BY hashtag ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0)::BIGINT
                    AS previous FROM hourly)
SELECT hour * 3600 AS hour_start, row_number() OVER (PARTITION BY hour ORDER BY 24 * total / (previous + 24) DESC, hashtag)::INTEGER AS rank,
       hashtag, total, previous, 24 * total / (previous + 24) AS growth
FROM grown QUALIFY rank <= 10"""
)
TAG_TOTALS_WITHOUT_BOTS_SQL = _with(
    """bots AS (SELECT user_id FROM accepted WHERE user_id IS NOT NULL AND ts_us IS NOT NULL
         GROUP BY user_id, floor(ts_us / 86400000000) HAVING count(DISTINCT floor(ts_us / 3600000000)) >= 20)
SELECT folded AS tag, count(*) AS total,
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM bots)) AS without_bots
FROM watched GROUP BY 1"""
)
TRACK_LIST_MATCHES_SQL = _with(
    """terms AS (SELECT DISTINCT upper(word) AS term FROM tokens WHERE word[1] IN ('#', '@') AND word NOT IN ('#', '@'))
SELECT term, count(*) AS posts FROM terms JOIN accepted ON contains(upper(text), term) GROUP BY 1"""
)
HASHTAG_FIRST_SEEN_SQL = _with(
    _HASHTAGS
    + """
SELECT hashtag, min(ts_us) AS first_ts_us, max(ts_us) AS last_ts_us, count(*) AS total,
       count(DISTINCT floor(ts_us / 3600000000)) AS hours
FROM hashtags WHERE ts_us IS NOT NULL GROUP BY 1"""
)
TAG_COOCCURRENCE_SQL = _with(
    """sets AS (SELECT DISTINCT rid, folded FROM watched)
SELECT a.folded AS tag_a, b.folded AS tag_b, count(*) AS posts
FROM sets a JOIN sets b ON a.rid = b.rid AND a.folded < b.folded GROUP BY 1, 2"""
)
TAG_AUDIENCE_OVERLAP_SQL = _with(
    """mentions AS (SELECT DISTINCT folded AS tag, user_id FROM watched WHERE user_id IS NOT NULL),
sizes AS (SELECT tag, count(*) AS authors FROM mentions GROUP BY 1),
shared AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
           FROM mentions a JOIN mentions b ON a.user_id = b.user_id AND a.tag < b.tag GROUP BY 1, 2)
SELECT a.tag AS tag_a, b.tag AS tag_b, a.authors AS authors_a, b.authors AS authors_b,
       coalesce(n, 0) AS authors_both, coalesce(n, 0) / (a.authors + b.authors - coalesce(n, 0)) AS jaccard
FROM sizes a JOIN sizes b ON a.tag < b.tag LEFT JOIN shared ON tag_a = a.tag AND tag_b = b.tag"""
)
TAG_AUTHOR_RETENTION_SQL = _with(
    """days AS (SELECT DISTINCT folded AS tag, user_id, CAST(make_timestamp(ts_us) AS DATE) AS day
         FROM watched WHERE user_id IS NOT NULL AND ts_us IS NOT NULL),
firsts AS (SELECT *, min(day) OVER (PARTITION BY tag, user_id) AS first_day FROM days),
counts AS (SELECT tag, first_day, day, count(*) AS authors FROM firsts GROUP BY 1, 2, 3)
SELECT c.*, c.authors / s.authors AS share
FROM counts c JOIN counts s ON s.tag = c.tag AND s.first_day = c.first_day AND s.day = s.first_day"""
)
WATCHLIST_SUGGESTIONS_SQL = _with(
    _HASHTAGS
    + """,
held AS (SELECT DISTINCT rid, hashtag, hashtag IN (SELECT upper(tag) FROM watchlist) AS watched FROM hashtags),
posts AS (SELECT hashtag, count(*) AS posts FROM held GROUP BY 1),
pairs AS (SELECT a.hashtag AS tag, b.hashtag AS hashtag, count(*) AS shared
          FROM held a JOIN held b USING (rid) WHERE a.watched AND NOT b.watched GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT tag, pairs.hashtag, shared, h.posts, shared * n / (t.posts * h.posts) AS lift
FROM pairs JOIN posts h ON h.hashtag = pairs.hashtag JOIN posts t ON t.hashtag = tag, (SELECT count(*) AS n FROM accepted)
WHERE shared * n > t.posts * h.posts"""
)
TAG_HOURLY_TREND_SQL = _with(
    f"""hourly AS (
  SELECT folded AS tag, (floor(ts_us / 1000000)::BIGINT - {TREND_SPAN_START}) // 3600 AS h, count(*)::DOUBLE AS y
  FROM watched WHERE ts_us IS NOT NULL
    AND floor(ts_us / 1000000)::BIGINT >= {TREND_SPAN_START}
    AND floor(ts_us / 1000000)::BIGINT < {TREND_SPAN_START} + {TREND_SPAN_HOURS} * 3600
  GROUP BY 1, 2
),
tags AS (SELECT DISTINCT tag FROM hourly),
dense AS (SELECT t.tag, g.h::DOUBLE AS h, coalesce(y, 0) AS y
          FROM tags t CROSS JOIN range({TREND_SPAN_HOURS}) g(h) LEFT JOIN hourly USING (tag, h))
SELECT tag, regr_slope(y, h) AS slope, regr_intercept(y, h) AS intercept,
       CASE WHEN var_pop(y) > 1e-12 THEN regr_r2(y, h) END AS r2
FROM dense GROUP BY tag"""
)


def _watched(spark: SparkSession, root: str) -> DataFrame:
    return T.watched_tokens(
        common.accepted(spark, root), common.watchlist(spark, root), keep=["post_id", "ts_us", "user_id", "lang", "landed_at"]
    )


def _hashtags(spark: SparkSession, root: str) -> DataFrame:
    return T.folded_hashtags(T.tokenize(common.accepted(spark, root)))


def _folded_counts(spark: SparkSession, root: str) -> DataFrame:
    return W.windowed_tag_counts(T.watched_tokens(common.accepted(spark, root), common.watchlist(spark, root)), fold_case=True)


def author_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per author and watched tag: occurrences and distinct posts."""
    return I.author_tag_counts(_watched(spark, root))


def top_authors_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """The ten authors mentioning each watched tag most, with their share."""
    return I.top_authors_per_tag(I.author_tag_counts(_watched(spark, root)))


def lang_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Watched tag occurrences per post language."""
    return I.lang_tag_counts(_watched(spark, root))


def arrival_vs_event_window_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: mentions an arrival-time count puts in another window."""
    return I.arrival_vs_event_window_shift(_watched(spark, root))


def case_variant_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per watched tag: mentions lost by case-sensitive counting."""
    return I.case_variant_loss(_watched(spark, root), common.watchlist(spark, root))


def all_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every hashtag per UTC event hour, case folded."""
    return I.all_hashtag_counts(_hashtags(spark, root))


def top_hashtags_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent hashtags of each UTC event hour."""
    return I.top_hashtags_per_hour(I.all_hashtag_counts(_hashtags(spark, root)))


def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The ten hashtags of each event hour whose mentions grew most over the day before."""
    return I.trending_hashtags(_hashtags(spark, root))


def tag_totals_without_bots(spark: SparkSession, root: str) -> DataFrame:
    """Each watched tag's mentions with and without accounts that post round the clock."""
    return U.tag_totals_without_bots(_watched(spark, root), U.round_the_clock_accounts(common.accepted(spark, root)))


def track_list_matches(spark: SparkSession, root: str) -> DataFrame:
    """The posts that mention each account and hashtag of the feed, whatever the case or what surrounds it."""
    posts, out = common.accepted(spark, root), new_run_dir(spark, "track_list_matches")
    K.tails(posts).withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{out}/tails")
    K.track_terms(posts).write.parquet(f"{out}/terms")
    return K.track_list_matches(spark.read.parquet(f"{out}/tails"), spark.read.parquet(f"{out}/terms"))


def hashtag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Every hashtag's first and last event time, volume and active hours."""
    return I.hashtag_first_seen(_hashtags(spark, root))


def tag_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Posts holding each pair of different watched tags."""
    sets = C.tag_sets(common.accepted(spark, root), C.watched_keep(common.watchlist(spark, root)))
    return C.tag_pairs(sets)


def tag_cooccurrence_components(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags grouped into clusters linked by shared posts."""
    return C.connected_components(C.tag_sets(common.accepted(spark, root), C.hashtag_keep))


def tag_cooccurrence_rank(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags ranked by PageRank in the co-mention graph."""
    scores = C.pagerank(C.tag_sets(common.accepted(spark, root), C.hashtag_keep))
    # Scores equal in exact arithmetic can differ in the last bits after summation
    # in another order, so ranks compare scores to nine significant digits.
    digits = F.format_string("%.8e", F.col("score")).cast("double")
    ranked = global_rank(scores, [digits.desc(), F.col("tag").asc()])
    return ranked.select(F.col("tag").alias("hashtag"), "score", "rank")


def tag_audience_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Authors that each pair of watched tags has in common."""
    return U.tag_audience_overlap(_watched(spark, root))


def tag_author_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many new authors of each watched tag and day return on later days."""
    return U.tag_author_retention(_watched(spark, root))


def watchlist_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Unwatched hashtags that come with a watched tag more often than chance."""
    return U.watchlist_suggestions(common.accepted(spark, root), common.watchlist(spark, root))


def tag_hourly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line through each watched tag's hourly counts."""
    return R.tag_hourly_trend(_folded_counts(spark, root), TREND_SPAN_START, TREND_SPAN_HOURS)


def tag_spike_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows where a watched tag jumps far above its recent level."""
    return R.tag_spike_windows(_folded_counts(spark, root))


def window_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each watched tag's next window counts forecast from stored history."""
    return R.window_count_forecast(common.tag_history(spark, root), common.watchlist(spark, root))


def approx_distinct_authors_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per watched tag and UTC day."""
    return A.approx_distinct_authors_per_tag(_watched(spark, root))


def approx_distinct_hashtags_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct hashtags per UTC event hour."""
    return A.approx_distinct_hashtags_per_hour(_hashtags(spark, root))


def approx_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter hashtags of the whole feed with their counts."""
    return A.approx_top_hashtags(_hashtags(spark, root))


def approx_arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile arrival lag per event hour."""
    return A.approx_arrival_lag_quantiles(common.accepted(spark, root))


def approx_window_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated typical and peak window counts of each watched tag."""
    return A.approx_window_count_quantiles(_folded_counts(spark, root))


def fused_tag_loss(spark: SparkSession, root: str) -> DataFrame:
    """Watched mentions on the line stream that run into a neighbouring token and go uncounted."""
    lines = common.relay_lines(spark, root)
    tokens = lines.select(F.explode(token_array(F.col("line"))).alias("word"))
    return I.fused_tag_loss(tokens, common.watchlist(spark, root))


def tag_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of each watched tag in event time, split by five quiet minutes."""
    return R.tag_activity_sessions(_folded_counts(spark, root))


def relay_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts rebuilt from the line stream: rows received 1 µs apart joined back into one text."""
    return Y.relay_posts(common.relay_lines(spark, root))
