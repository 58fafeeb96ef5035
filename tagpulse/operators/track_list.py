"""Matching posts against a track list that grows with the feed.

A tracked term starts with ``#`` or ``@`` and holds no separator, so wherever a
post contains it, some token has it from one of these signs on. Posts are cut
into such tails, and a tail finds the terms that it starts with by equality,
with one lookup for each length that a term has. No post is compared with
every term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import fold, token_array

SIGNS = "[#@]"


def track_terms(posts: DataFrame) -> DataFrame:
    """All accounts and hashtags that posts name: upper-case tokens that start with ``@`` or ``#``, the bare signs left out."""
    words = posts.select(F.explode(token_array(F.col("text"))).alias("word"))
    named = words.where(F.col("word").rlike(f"^{SIGNS}") & ~F.col("word").isin("#", "@"))
    return named.select(fold(F.col("word")).alias("term")).distinct()


def tails(posts: DataFrame) -> DataFrame:
    """The distinct sets of tails that posts hold, as ``tails``, and how many ``posts`` hold each."""

    def from_signs(word: F.Column) -> F.Column:
        pieces = F.split(word, f"(?={SIGNS})")
        return F.transform(
            F.filter(F.sequence(F.lit(1), F.size(pieces)), lambda k: F.element_at(pieces, k).rlike(f"^{SIGNS}")),
            lambda k: F.array_join(F.slice(pieces, k, F.size(pieces)), ""),
        )

    signed = F.filter(token_array(fold(F.col("text"))), lambda word: word.rlike(SIGNS))
    held = posts.select(F.array_sort(F.array_distinct(F.flatten(F.transform(signed, from_signs)))).alias("tails"))
    return held.where(F.size("tails") > 0).groupBy("tails").agg(F.count("*").alias("posts"))


def track_list_matches(tail_sets: DataFrame, terms: DataFrame) -> DataFrame:
    """For each of ``terms`` the posts whose upper-case text contains it; terms without a post have no row.

    ``tail_sets`` comes from ``tails`` and needs an ``id`` per row. Posts with
    the same tails are looked up once, so a tag that a third of the feed holds
    costs little more than a rare one.
    """
    lengths = F.array(*(F.lit(n) for (n,) in terms.select(F.length("term")).distinct().sort("length(term)").collect()))
    by_tail = tail_sets.select("id", "posts", F.explode("tails").alias("tail"))
    starts = F.filter(lengths, lambda n: n <= F.length("tail"))
    heads = by_tail.select("tail").distinct().select(
        "tail", F.explode(F.transform(starts, lambda n: F.substring("tail", 1, n))).alias("term")
    )
    found = by_tail.join(heads.join(terms, "term"), "tail")
    return found.select("id", "posts", "term").distinct().groupBy("term").agg(F.sum("posts").alias("posts"))
