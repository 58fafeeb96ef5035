"""Tokens of post text: every token, hashtags, watched tags and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import fold, is_hashtag, token_array
from tagpulse.operators.ranking import global_rank
from tagpulse.sources.watchlist import Watchlist

TOKEN_COLUMNS = ["post_id", "ts_us", "position", "word"]


def tokenize(posts: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per non-empty token with its 0-based ``position`` among the post's tokens.

    ``keep`` lists the post columns carried to each token row.
    """
    keep = ["post_id", "ts_us"] if keep is None else keep
    return posts.select(*keep, F.posexplode(token_array(F.col(text))).alias("position", "word"))


def token_view(posts: DataFrame, name: str | None = None) -> DataFrame:
    """Every token occurrence of every post; registered as SQL view ``name`` when given."""
    tokens = tokenize(posts)
    if name:
        tokens.createOrReplaceTempView(name)
    return tokens


def hashtag_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens starting with ASCII ``#``, the bare ``#`` included."""
    return tokens.where(is_hashtag(F.col("word")))


def watched_filter(tokens: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Tokens whose whole upper-case form is a watched tag; ``folded`` holds that form.

    The spelling in ``word`` is kept, so ``#vrn`` and ``#VRN`` stay distinct
    unless a caller groups on ``folded``.
    """
    word = F.col("word")
    folded = fold(word)
    return tokens.where(is_hashtag(word) & folded.isin(watchlist.upper_tags)).withColumn("folded", folded)


def watched_tokens(posts: DataFrame, watchlist: Watchlist, keep: list[str] | None = None) -> DataFrame:
    """Watched tag occurrences of ``posts`` with ``position``, ``word`` and ``folded``."""
    return watched_filter(tokenize(posts, keep=keep), watchlist)


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each exact token, ranked from the most frequent down.

    Ties in ``total`` are broken by ``word`` in binary order, so ranks are unique.
    """
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
    return global_rank(counts, [F.col("total").desc(), F.col("word").asc()]).select("word", "total", "rank")


def folded_hashtags(tokens: DataFrame) -> DataFrame:
    """Hashtag occurrences in upper case as ``hashtag``, the bare ``#`` left out."""
    word = F.col("word")
    return tokens.where(is_hashtag(word) & (word != "#")).withColumn("hashtag", fold(word))
