"""Loading the inputs every named job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.operators.posts import accepted_posts, classify_feed
from tagpulse.sources.tables import read_table, spread
from tagpulse.sources.watchlist import Watchlist, load_watchlist


def feed(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "feed_lines"))


def classified(spark: SparkSession, root: str) -> DataFrame:
    return classify_feed(feed(spark, root))


def accepted(spark: SparkSession, root: str) -> DataFrame:
    return accepted_posts(feed(spark, root))


def watchlist(spark: SparkSession, root: str) -> Watchlist:
    return load_watchlist(read_table(spark, root, "watchlist"))


def topic_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_log")


def tag_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_history")


def relay_lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "relay_lines"))
