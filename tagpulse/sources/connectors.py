"""Reading and writing the feed, the line stream, the topic log and the history
through any Spark data source.

The defaults are files: parquet or JSON-lines folders for the feed, a parquet
topic log with the broker record columns (``topic, partition, offset, key,
value``) and a date-partitioned parquet history. The same functions take a
``fmt`` and options, so a broker (``fmt="kafka"``), a socket line source
(``fmt="socket"``) or a document store connector can be used where its
package is on the classpath; the columns stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagpulse.functions.epoch import utc_date
from tagpulse.sources.tables import SCHEMAS, read_feed_text
from tagpulse.sources.watchlist import Watchlist

HISTORY_STORE_SCHEMA = "name STRING, count BIGINT, time BIGINT, dt DATE"


def read_feed(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet", **options) -> DataFrame:
    """Landed feed lines ``value, landed_at, source_file``.

    ``fmt="text"`` reads raw JSON-lines files and takes the arrival time and
    path from file metadata; ``parquet`` reads landed tables of that schema.
    """
    if fmt == "text":
        return read_feed_text(spark, path, streaming)
    reader = spark.readStream if streaming else spark.read
    return reader.schema(SCHEMAS["feed_lines"]).options(**options).format(fmt).load(path)


def read_lines(spark: SparkSession, fmt: str = "text", path: str | None = None, **options) -> DataFrame:
    """The line stream ``line, received_at``.

    ``fmt="text"`` follows a folder of landed text files, stamping each line
    with the micro-batch time; ``fmt="socket"`` reads a TCP line source with
    Spark's ``includeTimestamp`` option (host and port in ``options``).
    """
    if fmt == "socket":
        raw = spark.readStream.format("socket").option("includeTimestamp", True).options(**options).load()
        return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("received_at"))
    raw = spark.readStream.format(fmt).options(**options).load(path)
    return raw.select(F.col("value").alias("line"), F.current_timestamp().alias("received_at"))


def subscribe_stream(spark: SparkSession, watchlist: Watchlist, fmt: str = "kafka", **options) -> DataFrame:
    """A broker subscription to exactly the watchlist topics, as log rows.

    Kafka's source yields ``topic, partition, offset, key, value, timestamp``;
    ``timestamp`` becomes ``published_at``.
    """
    raw = (
        spark.readStream.format(fmt)
        .option("subscribe", ",".join(watchlist.topic_list))
        .options(**options)
        .load()
    )
    return raw.select("topic", "partition", "offset", "key", "value", F.col("timestamp").alias("published_at"))


def publish_stream(messages: DataFrame, fmt: str = "kafka", **options) -> DataStreamWriter:
    """A stream writer sending each row to the topic its ``topic`` column names."""
    return messages.select("topic", "key", "value").writeStream.format(fmt).options(**options)


def publish(messages: DataFrame, fmt: str = "kafka", **options) -> None:
    """Batch-send messages to the topic each row names."""
    messages.select("topic", "key", "value").write.format(fmt).options(**options).save()


def read_history(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The stored history with a fixed schema; with parquet, ``dt`` is the partition column."""
    return spark.read.schema(HISTORY_STORE_SCHEMA).options(**options).format(fmt).load(path)


def write_history(records: DataFrame, fmt: str = "parquet", path: str | None = None, **options) -> None:
    """Append history records; file formats get one folder per UTC date."""
    dated = records.withColumn("dt", utc_date(F.col("time")))
    writer = dated.write.mode("append").options(**options).format(fmt)
    if fmt in ("parquet", "orc", "json"):
        writer = writer.partitionBy("dt")
    if path:
        writer.save(path)
    else:
        writer.save()


def preview(df: DataFrame, rows: int = 20) -> None:
    """Print the first rows, as the live console preview did; use inside a batch handler."""
    df.show(rows, truncate=False)
