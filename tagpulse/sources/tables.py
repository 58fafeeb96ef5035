"""Fixed schemas and readers for the tables the jobs consume.

Every table is read with a declared schema, never inferred, so a batch job
and a file stream over the same folder see the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_LINES_SCHEMA = "value STRING, landed_at TIMESTAMP, source_file STRING"
RELAY_LINES_SCHEMA = "line STRING, received_at TIMESTAMP"
TOPIC_LOG_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, published_at TIMESTAMP"
)
TAG_HISTORY_SCHEMA = "_id STRING, name STRING, count BIGINT, time BIGINT, timestamp STRING"
WATCHLIST_SCHEMA = "tag STRING, topic STRING, track_term STRING"

SCHEMAS = {
    "feed_lines": FEED_LINES_SCHEMA,
    "relay_lines": RELAY_LINES_SCHEMA,
    "topic_log": TOPIC_LOG_SCHEMA,
    "tag_history": TAG_HISTORY_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one of the known tables under ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Use every core on a scan that yields fewer splits than the cluster has cores.

    Parquet splits at row-group boundaries, so a table written as one or two
    row groups is read by one or two tasks. Parsing and tokenising are
    CPU-bound, so such a scan is spread round-robin over the default
    parallelism. A scan with more splits stays as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= target else df.repartition(target)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over the parquet files of table ``name`` in ``folder``.

    Files are picked up oldest first by modification time. The table may be one
    ``<name>.parquet`` file, a folder of that name with part files, or several
    landed files or folders whose names start with it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def read_feed_text(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Landed JSON-lines files as feed rows.

    ``landed_at`` is the file's modification time and ``source_file`` its path,
    both taken from the file metadata of the text source.
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.format("text").load(path)
    return raw.selectExpr(
        "value", "_metadata.file_modification_time AS landed_at", "_metadata.file_path AS source_file"
    )
