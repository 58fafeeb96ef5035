"""Continuous versions of the jobs, on Structured Streaming with checkpoints.

Every query keeps its progress in a checkpoint folder and writes through a
sink that tolerates a replayed micro-batch:

- File sinks (append mode) commit each batch once through their own log, and
  a stream that follows such a folder reads only committed files.
- ``foreachBatch`` sinks append each batch into its own ``batch_id``
  partition. A batch replayed after a failure carries the same id and the
  same rows, so a replay can only repeat identical rows inside that
  partition; the readers of these outputs collapse such repeats.
- Window counts are kept in stores whose hours are recounted and replaced as
  rows land, see ``tagpulse.streaming.window_store``.

``trigger`` is ``None`` to process what is available and stop
(``availableNow``), or an interval such as ``"10 seconds"``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagpulse.functions.codec import encode_integer
from tagpulse.functions.text import fold, is_hashtag, token_array
from tagpulse.operators import messages as M
from tagpulse.operators import posts as P
from tagpulse.operators.messages import topic_name
from tagpulse.operators.tokens import watched_tokens
from tagpulse.operators.windows import event_window, windowed_tag_counts
from tagpulse.sources.sinks import with_history_date
from tagpulse.sources.watchlist import Watchlist
from tagpulse.streaming.consumed import first_deliveries
from tagpulse.streaming.window_store import (
    keep_counts,
    keep_counts_after_deletions,
    open_store,
    replace_hours,
    with_date_and_hour,
)

WINDOW = "10 seconds"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``availableNow`` when ``trigger`` is None, else a processing-time trigger."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def append_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Append one micro-batch's rows under ``path/batch_id=<id>``."""
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy("batch_id").format(fmt).save(
        path
    )


def open_batch_log(spark: SparkSession, path: str, schema: str) -> None:
    """Create an output of ``append_batch_partition`` without rows, so it can be read before any batch has some."""
    append_batch_partition(spark.createDataFrame([], schema), path, 0)


def for_each_batch(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None
) -> StreamingQuery:
    """Run ``handle`` on every micro-batch alone; nothing carries over between batches."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def ingest_feed_stream(
    feed: DataFrame, watchlist: Watchlist, out: str, checkpoint: str, trigger: str | None = None
) -> list[StreamingQuery]:
    """Continuously sort landed feed lines into tracked posts, their text lines and a quarantine.

    One query parses the feed once and stages tracked posts and rejected
    lines in a parquet file sink partitioned by outcome (``out/staged``; the
    tracked posts are its ``outcome=tracked`` part). Two more queries follow
    that folder: one writes the quarantine (``out/quarantine``), one the UTF-8
    text lines (``out/lines``). Every sink commits each batch exactly once.
    With ``trigger=None`` the staging query finishes before the others start.
    """
    spark = feed.sparkSession
    staging = (
        P.staged_feed(feed, watchlist)
        .writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("outcome")
        .option("checkpointLocation", f"{checkpoint}/staged")
    )
    queries = [with_trigger(staging, trigger).start(f"{out}/staged")]
    if trigger is None:
        queries[0].awaitTermination()
    staged = spark.readStream.schema(P.STAGED_SCHEMA).parquet(f"{out}/staged")
    quarantine = (
        staged.where(F.col("outcome") == "rejected")
        .select(*P.REJECTED_COLUMNS)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    lines = (
        staged.where(F.col("outcome") == "tracked")
        .select(F.col("text").alias("value"))
        .writeStream.outputMode("append")
        .format("text")
        .option("checkpointLocation", f"{checkpoint}/lines")
    )
    queries.append(with_trigger(quarantine, trigger).start(f"{out}/quarantine"))
    queries.append(with_trigger(lines, trigger).start(f"{out}/lines"))
    return queries


def tracked_posts(spark: SparkSession, out: str) -> DataFrame:
    """The tracked posts an ingest stream staged under ``out``."""
    staged = spark.read.schema(P.STAGED_SCHEMA).parquet(f"{out}/staged")
    return staged.where(F.col("outcome") == "tracked").select("post_id", "ts_us", "text", "landed_at")


def event_time_counts(feed: DataFrame, watchlist: Watchlist, fold_case: bool = False, delay: str = WINDOW) -> DataFrame:
    """Streaming watched tag counts per 10-second event-time window, with a watermark.

    The watermark is set on the post's event time before tokenising, so
    every accepted post with an event time advances it, whether or not it
    mentions a watched tag.
    """
    posts = P.classify_feed(feed).where(F.col("reason").isNull() & F.col("ts_us").isNotNull())
    timed = posts.select(F.timestamp_micros("ts_us").alias("ts"), "text").withWatermark("ts", delay)
    tokens = timed.select("ts", F.explode(token_array(F.col("text"))).alias("word"))
    watched = tokens.where(is_hashtag(F.col("word")) & fold(F.col("word")).isin(watchlist.upper_tags))
    key = fold(F.col("word")) if fold_case else F.col("word")
    counts = watched.groupBy(F.window("ts", WINDOW), key.alias("word")).agg(F.count(F.lit(1)).alias("total"))
    return counts.select(
        F.unix_seconds(F.col("window.start")).alias("window_start"),
        F.unix_seconds(F.col("window.end")).alias("window_end"),
        "word",
        "total",
    )


def windowed_tag_counts_stream(
    feed: DataFrame, watchlist: Watchlist, out: str, checkpoint: str, trigger: str | None = None, delay: str = WINDOW
) -> StreamingQuery:
    """Append each closed event-time window's counts to a parquet folder, exactly once.

    A window is final once the watermark (the largest event time seen, less
    ``delay``) passes its end; rows later than that are dropped as late.
    """
    counts = event_time_counts(feed, watchlist, delay=delay)
    writer = counts.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start(out)


def publish_counts(watchlist: Watchlist, topic_log: str, history: str | None) -> Callable[[DataFrame], None]:
    """A function that puts recounted windows into the topic log and, for the watchlist's topics, into the history."""

    def publish(counts: DataFrame) -> None:
        messages = counts.select(
            "hour",
            topic_name(F.col("word")).alias("topic"),
            encode_integer(F.col("window_end")).alias("key"),
            encode_integer(F.col("total")).alias("value"),
            F.current_timestamp().alias("published_at"),
        )
        replace_hours(messages, topic_log, "hour")
        if history:
            named = counts.select(topic_name(F.col("word")).alias("topic"), "total", "window_end")
            records = M.subscribe(named, watchlist).toDF("name", "count", "time")
            replace_hours(with_date_and_hour(records), history, "dt", "hour")

    return publish


def keep_window_counts(
    rows: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    watchlist: Watchlist,
    topic_log: str,
    checkpoint: str,
    trigger: str | None = None,
    history: str | None = None,
) -> StreamingQuery:
    """Count a stream per window and keep the topic log and the history at the full counts.

    ``count`` turns a micro-batch into ``(window_end, word, total)``. The
    topic log holds one message per topic and window end, and the history one
    record, whatever the order in which rows land, the split into batches and
    the number of restarts. Additions are kept beside the checkpoint.
    """
    spark = rows.sparkSession
    open_store(spark, topic_log, PUBLISHED_SCHEMA, "hour")
    if history:
        open_store(spark, history, LIVE_HISTORY_SCHEMA, "dt", "hour")
    publish = publish_counts(watchlist, topic_log, history)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep_counts(count(batch), batch_id, f"{checkpoint}/counts", publish)

    return for_each_batch(rows, handle, checkpoint, trigger)


def live_tag_counts(
    lines: DataFrame,
    watchlist: Watchlist,
    topic_log: str,
    checkpoint: str,
    fold_case: bool = False,
    trigger: str | None = None,
    history: str | None = None,
) -> StreamingQuery:
    """Publish the line stream's counts per 10-second arrival window, one topic per tag.

    With ``history``, counts of the watchlist's topics are also stored there.
    Repeated lines count again. See ``keep_window_counts``.
    """

    def count(batch: DataFrame) -> DataFrame:
        timed = batch.select(F.unix_micros("received_at").alias("ts_us"), F.col("line").alias("text"))
        return windowed_tag_counts(watched_tokens(timed, watchlist, keep=["ts_us"]), fold_case)

    return keep_window_counts(lines, count, watchlist, topic_log, checkpoint, trigger, history)


def feed_tag_counts(
    feed: DataFrame,
    watchlist: Watchlist,
    topic_log: str,
    checkpoint: str,
    fold_case: bool = False,
    trigger: str | None = None,
    history: str | None = None,
) -> StreamingQuery:
    """Publish the feed's counts per 10-second event-time window, however late a post lands.

    See ``keep_window_counts``; ``windowed_tag_counts_stream`` is the form
    that closes windows and leaves late posts out.
    """

    def count(batch: DataFrame) -> DataFrame:
        return windowed_tag_counts(watched_tokens(P.accepted_posts(batch), watchlist), fold_case)

    return keep_window_counts(feed, count, watchlist, topic_log, checkpoint, trigger, history)


def tag_counts_after_deletions(
    feed: DataFrame, watchlist: Watchlist, store: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Keep event-time window counts of the feed, without the mentions of posts that it deletes.

    The store at ``store`` holds ``window_end``, ``word``, ``total`` and, for
    what deletions took back, ``withdrawn``. Notices count whenever they land.
    """
    open_store(feed.sparkSession, store, CORRECTED_SCHEMA, "hour")

    def handle(batch: DataFrame, batch_id: int) -> None:
        watched = watched_tokens(P.accepted_posts(batch), watchlist)
        mentions = event_window(watched).groupBy("post_id", "window_end", "word").agg(F.count("*").alias("added"))
        keep_counts_after_deletions(mentions, P.deleted_posts(batch), batch_id, f"{checkpoint}/log", store)

    return for_each_batch(feed, handle, checkpoint, trigger)


def published_counts(spark: SparkSession, topic_log: str) -> DataFrame:
    """The messages of a published log as window count rows."""
    log = spark.read.schema(PUBLISHED_SCHEMA).parquet(topic_log)
    window_end = F.col("key").cast("string").cast("bigint")
    return log.select(
        (window_end - 10).alias("window_start"),
        window_end.alias("window_end"),
        F.concat(F.lit("#"), F.col("topic")).alias("word"),
        F.col("value").cast("string").cast("bigint").alias("total"),
    )


def per_batch_tag_counts(
    lines: DataFrame, watchlist: Watchlist, out: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Count watched spellings within each micro-batch alone, as the live job did.

    Nothing carries over between batches; a batch without watched tokens
    writes nothing. Read the result with ``batch_counts``.
    """
    open_batch_log(lines.sparkSession, out, "word STRING, total BIGINT")

    def handle(batch: DataFrame, batch_id: int) -> None:
        tokens = batch.select(F.explode(token_array(F.col("line"))).alias("word"))
        watched = tokens.where(is_hashtag(F.col("word")) & fold(F.col("word")).isin(watchlist.upper_tags))
        counts = watched.groupBy("word").agg(F.count(F.lit(1)).alias("total")).persist()
        try:
            if not counts.isEmpty():
                append_batch_partition(counts, out, batch_id)
        finally:
            counts.unpersist()

    return for_each_batch(lines, handle, checkpoint, trigger)


def batch_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per-batch counts written by ``per_batch_tag_counts``; a replayed batch's repeats collapse."""
    counts = spark.read.schema("word STRING, total BIGINT, batch_id BIGINT").parquet(path)
    return counts.dropDuplicates(["batch_id", "word"]).select("batch_id", "word", "total")


def archive_counts_stream(
    log: DataFrame,
    watchlist: Watchlist,
    history: str,
    rejects: str,
    checkpoint: str,
    fold_case: bool = False,
    trigger: str | None = None,
) -> list[StreamingQuery]:
    """Archive the subscribed topics of a log stream into the date-partitioned history.

    Every message is stored once, however late it or a copy of it lands.
    Accepted records and rejects go to two file sinks with their own
    checkpoints, each committing every batch exactly once.
    """
    messages = first_deliveries(M.archived_topics(log, watchlist, fold_case))
    records = with_history_date(M.history_records(messages))
    history_writer = (
        records.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("dt")
        .option("checkpointLocation", f"{checkpoint}/history")
    )
    reject_writer = (
        M.message_rejects(messages)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejects")
    )
    return [
        with_trigger(history_writer, trigger).start(history),
        with_trigger(reject_writer, trigger).start(rejects),
    ]


PUBLISHED_SCHEMA = "topic STRING, key BINARY, value BINARY, published_at TIMESTAMP, hour BIGINT"
LIVE_HISTORY_SCHEMA = "name STRING, count BIGINT, time BIGINT, dt DATE, hour BIGINT"
CORRECTED_SCHEMA = "window_end BIGINT, word STRING, total BIGINT, withdrawn BIGINT, hour BIGINT"
