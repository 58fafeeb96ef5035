"""Count messages: encoding window counts, reading the topic log and archiving it.

A message is identified by ``(topic, partition, offset)``; rows that repeat
those three are copies of one message. Values and keys are bare decimal
integers in UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.codec import decode_integer, encode_integer, integer_reject_reason
from tagpulse.functions.text import fold
from tagpulse.sources.watchlist import Watchlist

MESSAGE_ID = ["topic", "partition", "offset"]


def topic_name(word: Column) -> Column:
    """The topic a token publishes to: the token without exactly its first character."""
    return F.substring(word, 2, 2_147_483_647)


def encode_messages(counts: DataFrame) -> DataFrame:
    """Window counts ``(window_end, word, total)`` as messages ``(topic, key, value)``."""
    return counts.select(
        topic_name(F.col("word")).alias("topic"),
        encode_integer(F.col("window_end")).alias("key"),
        encode_integer(F.col("total")).alias("value"),
    )


def subscribe(log: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Rows of the subscribed topics, names matched exactly; pushed down to the scan."""
    return log.where(F.col("topic").isin(watchlist.topic_list))


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message id; exact repeats collapse."""
    return log.dropDuplicates(MESSAGE_ID)


def decode_messages(log: DataFrame) -> DataFrame:
    """Distinct messages with ``count`` and ``key_time`` decoded (NULL when not an integer).

    Copies of a message are identical rows, so each message keeps the
    minimum of its decoded fields. Decoding happens before the shuffle, which
    then carries only fixed-width values, and the deduplication is a hash
    aggregation with partial aggregation.
    """
    return log.groupBy(*MESSAGE_ID).agg(
        F.min(decode_integer(F.col("value"))).alias("count"),
        F.min(decode_integer(F.col("key"))).alias("key_time"),
        F.min("published_at").alias("published_at"),
    )


def rejected_messages(log: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Subscribed messages whose value is not a 64-bit integer, with the reason.

    Copies of a message share its value, so undecodable rows are picked out
    first and only that small remainder is deduplicated.
    """
    return message_rejects(subscribe(log, watchlist)).dropDuplicates(MESSAGE_ID)


def dedupe_messages(decoded: DataFrame) -> DataFrame:
    """Keep the lowest-offset message per ``(topic, partition, key_time)``.

    Producer retries repeat a window's message at a later offset. Messages
    without a key cannot be matched and are all kept. One hash aggregation
    with fixed-width buffers (``min_by`` on the offset) does it, with partial
    aggregation and no sort or window.
    """
    keyed = decoded.where(F.col("key_time").isNotNull())
    kept = keyed.groupBy("topic", "partition", "key_time").agg(
        F.min("offset").alias("offset"),
        F.min_by("count", "offset").alias("count"),
        F.min_by("published_at", "offset").alias("published_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    kept = kept.select("topic", "partition", "offset", "key_time", "count", "published_at", "copies")
    unkeyed = decoded.where(F.col("key_time").isNull()).select(
        "topic", "partition", "offset", "key_time", "count", "published_at", F.lit(1).cast("bigint").alias("copies")
    )
    return kept.unionByName(unkeyed)


def window_counts_from_log(deduped: DataFrame, watchlist: Watchlist) -> DataFrame:
    """One count per ``(name, time)`` from deduplicated messages of subscribed topics."""
    usable = deduped.where(
        F.col("topic").isin(watchlist.topic_list) & F.col("count").isNotNull() & F.col("key_time").isNotNull()
    )
    return usable.groupBy(F.col("topic").alias("name"), F.col("key_time").alias("time")).agg(
        F.sum("count").alias("count")
    )


def unsubscribed_topic_counts(decoded: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Per topic the store never reads: its folded watched name, messages and summed counts."""
    topics = watchlist.topic_list
    others = decoded.where(~F.col("topic").isin(topics))
    folded = fold(F.col("topic"))
    return others.groupBy("topic").agg(
        F.first(F.when(folded.isin(topics), folded), ignorenulls=True).alias("folded_name"),
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum("count"), F.lit(0).cast("bigint")).alias("total"),
    )


def message_publish_lag(decoded: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """Per topic: how long after the window end its messages were published."""
    keyed = decoded.where(F.col("key_time").isNotNull())
    lag = F.unix_micros(F.col("published_at")) / F.lit(1e6) - F.col("key_time")
    return keyed.withColumn("_lag", lag).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("_lag").alias("mean_lag_s"),
        F.max("_lag").alias("max_lag_s"),
        F.count(F.when(F.col("_lag") > late_after_seconds, F.lit(1))).alias("late"),
    )


def offset_gaps(log: DataFrame, bucket_size: int = 1_000_000) -> DataFrame:
    """Runs of missing offsets between the smallest and largest offset of each topic partition.

    Offsets are cut into buckets of ``bucket_size`` so no single partition of
    the log has to be sorted in one task: gaps inside a bucket come from a
    window over that bucket, gaps between buckets from a window over the
    per-bucket minimum and maximum, which has one row per bucket.
    """
    offsets = log.select("topic", "partition", "offset").where(F.col("offset").isNotNull()).distinct()
    bucketed = offsets.withColumn("_b", F.call_function("div", F.col("offset"), F.lit(bucket_size)))
    inner_w = Window.partitionBy("topic", "partition", "_b").orderBy("offset")
    inner = (
        bucketed.withColumn("_prev", F.lag("offset").over(inner_w))
        .where(F.col("offset") - F.col("_prev") > 1)
        .select("topic", "partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    bounds = bucketed.groupBy("topic", "partition", "_b").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    outer_w = Window.partitionBy("topic", "partition").orderBy("_b")
    across = (
        bounds.withColumn("_prev_hi", F.lag("_hi").over(outer_w))
        .where(F.col("_lo") - F.col("_prev_hi") > 1)
        .select("topic", "partition", (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    )
    gaps = inner.unionByName(across)
    return gaps.withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)


def archived_topics(log: DataFrame, watchlist: Watchlist, fold_case: bool = False) -> DataFrame:
    """Log rows the archive reads, with ``name`` the history name they are stored under.

    Exact mode reads only topics equal to a watchlist topic (a filter the
    scan receives); folded mode reads every topic whose upper case is one and
    names it by that form.
    """
    topics = watchlist.topic_list
    if fold_case:
        return log.where(fold(F.col("topic")).isin(topics)).withColumn("name", fold(F.col("topic")))
    return subscribe(log, watchlist).withColumn("name", F.col("topic"))


def history_records(messages: DataFrame) -> DataFrame:
    """Decodable messages as ``(name, count, time, partition, offset)``.

    ``time`` is the window end in the key, or the stamping second when the
    key holds none; in a stream that is the micro-batch time, so a replayed
    batch stamps the same second.
    """
    stamp = F.unix_seconds(F.current_timestamp())
    records = messages.select(
        "name",
        decode_integer(F.col("value")).alias("count"),
        F.coalesce(decode_integer(F.col("key")), stamp).alias("time"),
        "partition",
        "offset",
    )
    return records.where(F.col("count").isNotNull())


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages whose value does not decode, with the reason."""
    return messages.where(decode_integer(F.col("value")).isNull()).select(
        *MESSAGE_ID, "value", integer_reject_reason(F.col("value")).alias("reason")
    )


def archive_counts(log: DataFrame, watchlist: Watchlist, fold_case: bool = False) -> DataFrame:
    """History records from the distinct messages of the archived topics.

    Messages are deduplicated on their id after decoding, as in
    ``decode_messages``, so only fixed-width values are shuffled.
    """
    selected = archived_topics(log, watchlist, fold_case)
    messages = selected.groupBy(*MESSAGE_ID, "name").agg(
        F.min(decode_integer(F.col("value"))).alias("count"),
        F.min(decode_integer(F.col("key"))).alias("key_time"),
    )
    stamp = F.unix_seconds(F.current_timestamp())
    return messages.where(F.col("count").isNotNull()).select(
        "name", "count", F.coalesce(F.col("key_time"), stamp).alias("time"), "partition", "offset"
    )


def archive_rejects(log: DataFrame, watchlist: Watchlist, fold_case: bool = False) -> DataFrame:
    """Distinct messages the archive reads but cannot decode, with the reason."""
    return message_rejects(archived_topics(log, watchlist, fold_case)).dropDuplicates(MESSAGE_ID)
