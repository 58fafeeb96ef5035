"""The whole chain as one batch job: feed, window counts, topic log, history, range totals.

The feed is read and parsed once: a single generator sorts each line into
either its quarantine row or its watched-token rows, staged by kind, and
both the quarantine and the window counts are read from that small table.

Every hand-off goes through storage, as it would between separately run
stages: rejected lines to a quarantine, window counts to a topic log with one
folder per topic, subscribed messages to a history store with one folder per
UTC date, and the range query reads that store with partition pruning. One
watchlist drives every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.codec import decode_integer
from tagpulse.functions.text import fold, is_hashtag, token_array
from tagpulse.operators import history as H
from tagpulse.operators import messages as M
from tagpulse.operators import posts as P
from tagpulse.operators import windows as W
from tagpulse.plans import common
from tagpulse.plans.feed import FEED_CTE
from tagpulse.plans.history import RANGE_END, RANGE_START
from tagpulse.sources import sinks
from tagpulse.sources.watchlist import Watchlist
from tagpulse.sources.workspace import new_run_dir

TOPIC_LOG_SCHEMA = "key BINARY, value BINARY, published_at TIMESTAMP, topic STRING"
HISTORY_SCHEMA = "name STRING, count BIGINT, time BIGINT, dt DATE"

_CHAIN_BODY = f"""
SELECT substr(word, 2) AS name, count(*) AS total
FROM watched
WHERE ts_us IS NOT NULL
  AND floor(ts_us / 10000000)::BIGINT * 10 + 10 BETWEEN {RANGE_START} AND {RANGE_END}
  AND substr(word, 2) IN (SELECT topic FROM watchlist)
GROUP BY 1"""

FEED_TO_TOTALS_SQL = "WITH " + FEED_CTE.strip() + "\n" + _CHAIN_BODY
FEED_TO_TOTALS_FOLDED_SQL = "WITH " + FEED_CTE.strip() + "\n" + _CHAIN_BODY.replace("word", "folded")


def publish_window_counts(counts: DataFrame, topic_log: str) -> None:
    """Publish window counts as messages to the file-backed topic log."""
    messages = M.encode_messages(counts).withColumn("published_at", F.current_timestamp())
    sinks.publish_topics(messages, topic_log)


def archive_published(spark: SparkSession, topic_log: str, watchlist: Watchlist, history: str) -> None:
    """Read the subscribed topics' folders of the log and append their records to the history."""
    log = spark.read.schema(TOPIC_LOG_SCHEMA).parquet(topic_log)
    subscribed = M.subscribe(log, watchlist)
    stamp = F.unix_seconds(F.col("published_at"))
    records = subscribed.select(
        F.col("topic").alias("name"),
        decode_integer(F.col("value")).alias("count"),
        F.coalesce(decode_integer(F.col("key")), stamp).alias("time"),
    ).where(F.col("count").isNotNull())
    sinks.append_history(records, history)


SORTED_OUT_SCHEMA = (
    "value STRING, landed_at TIMESTAMP, source_file STRING, reason STRING, ts_us BIGINT, word STRING, kind STRING"
)


def sort_out(classified: DataFrame, watchlist: Watchlist) -> DataFrame:
    """One row per rejected line and one per watched token, from a single pass over the feed.

    A single generator emits, for each labelled line, either its reject row
    or the rows of its watched tokens, so the JSON parse and the tokenising
    run once although two outputs (the quarantine and the counts) need them.
    """
    tags = watchlist.upper_tags
    watched_words = F.filter(token_array(F.col("text")), lambda w: is_hashtag(w) & fold(w).isin(tags))
    null_str = F.lit(None).cast("string")
    reject = F.struct(
        F.col("value"), F.col("landed_at"), F.col("source_file"), F.col("reason"),
        F.lit(None).cast("bigint").alias("ts_us"), null_str.alias("word"), F.lit("rejected").alias("kind"),
    )
    tokens = F.transform(
        watched_words,
        lambda w: F.struct(
            null_str.alias("value"), F.lit(None).cast("timestamp").alias("landed_at"), null_str.alias("source_file"),
            null_str.alias("reason"), F.col("ts_us"), w.alias("word"), F.lit("watched").alias("kind"),
        ),
    )
    rows = F.when(F.col("reason").isNotNull(), F.array(reject)).otherwise(tokens)
    return classified.select(F.explode(rows).alias("r")).select("r.*")


def run_chain(
    spark: SparkSession, root: str, start: int, end: int, fold_case: bool, out: str
) -> DataFrame:
    """Run every stage under ``out`` and return the range totals read from the stored history."""
    wl = common.watchlist(spark, root)
    sort_out(P.classify_feed(common.feed(spark, root)), wl).write.partitionBy("kind").parquet(f"{out}/staged")
    staged = spark.read.schema(SORTED_OUT_SCHEMA).parquet(f"{out}/staged")
    # The rejected partition of the staged table is the quarantine.
    watched = staged.where(F.col("kind") == "watched").withColumn("folded", fold(F.col("word")))
    counts = W.windowed_tag_counts(watched, fold_case=fold_case)
    publish_window_counts(counts, f"{out}/topics")
    archive_published(spark, f"{out}/topics", wl, f"{out}/history")
    history = spark.read.schema(HISTORY_SCHEMA).parquet(f"{out}/history")
    return H.range_totals(history, start, end)


def feed_to_totals(spark: SparkSession, root: str, start: int = RANGE_START, end: int = RANGE_END) -> DataFrame:
    """Range totals of the stored counts after the whole chain, spellings kept."""
    return run_chain(spark, root, start, end, False, new_run_dir(spark, "feed_to_totals"))


def feed_to_totals_folded(spark: SparkSession, root: str, start: int = RANGE_START, end: int = RANGE_END) -> DataFrame:
    """Range totals after the whole chain with every spelling folded to its upper-case tag."""
    return run_chain(spark, root, start, end, True, new_run_dir(spark, "feed_to_totals_folded"))
