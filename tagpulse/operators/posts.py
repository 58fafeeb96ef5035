"""From landed feed lines to posts.

``classify_feed`` parses each line exactly once and labels it: accepted posts
carry their fields, rejected lines carry a reason. Every other post operator
is a projection or filter of that one labelled table, so accepted and
rejected rows always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.json_fields import deleted_post_id, post_fields, reject_reason
from tagpulse.sources.watchlist import Watchlist

ACCEPTED_COLUMNS = ["post_id", "ts_us", "user_id", "lang", "text", "landed_at"]
REJECTED_COLUMNS = ["value", "landed_at", "source_file", "reason"]


def classify_feed(feed: DataFrame) -> DataFrame:
    """Label every feed line with ``reason`` (NULL for a post) and its post fields.

    The JSON parse sits inside a one-element ``explode`` so that it is
    evaluated once per line: filters on the parsed fields cannot be pushed
    below a generator, which would otherwise copy the parse into each predicate.
    """
    parsed = feed.select("*", F.explode(F.array(F.try_parse_json("value"))).alias("_v"))
    v = F.col("_v")
    return parsed.select("*", reject_reason(v).alias("reason"), *post_fields(v)).drop("_v")


def accepted_posts(feed: DataFrame) -> DataFrame:
    """One row per valid post line (repeats kept): id, event time, author, language, text."""
    return classify_feed(feed).where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected_posts(feed: DataFrame) -> DataFrame:
    """One row per line that is not a valid post, with ``not_json``, ``no_text`` or ``not_string``."""
    return classify_feed(feed).where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def is_tracked(text: Column, watchlist: Watchlist) -> Column:
    """True when the upper-cased text contains any upper-cased track term."""
    upper = F.upper(text)
    terms = watchlist.upper_track_terms
    if not terms:
        return F.lit(False)
    cond = upper.contains(terms[0])
    for term in terms[1:]:
        cond = cond | upper.contains(term)
    return cond


def track_filter(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Keep posts whose text mentions a tracked term, ignoring case."""
    return posts.where(is_tracked(F.col("text"), watchlist))


def tracked_posts(classified: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Accepted, tracked posts from a classified feed, in the ingest output shape."""
    accepted = classified.where(F.col("reason").isNull())
    return track_filter(accepted, watchlist).select("post_id", "ts_us", "text", "landed_at")


def dedupe_posts(feed_or_classified: DataFrame) -> DataFrame:
    """One row per post id, keeping the earliest landed delivery.

    Ties on ``landed_at`` go to the smallest raw line in binary order.
    A single aggregation does it: the minimum of ``(landed_at, value)`` is taken
    per id with map-side partial aggregation, so redelivery groups never need a
    sort or a window. The kept line is parsed again afterwards, which spares
    the shuffle a second copy of its text.
    """
    classified = (
        feed_or_classified if "reason" in feed_or_classified.columns else classify_feed(feed_or_classified)
    )
    accepted = classified.where(F.col("reason").isNull() & F.col("post_id").isNotNull())
    grouped = accepted.groupBy("post_id").agg(
        F.min(F.struct("landed_at", "value")).alias("_kept"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    kept = classify_feed(grouped.select("_kept.*", "deliveries"))
    return kept.select("post_id", "ts_us", "text", "landed_at", "deliveries")


def deleted_posts(feed: DataFrame) -> DataFrame:
    """The ``post_id`` that each delete notice names.

    Only lines that can hold the key ``delete`` are parsed: JSON spells it out
    or escapes letters of it as ``\\u00..``.
    """
    may_delete = F.contains("value", F.lit("delete")) | F.contains("value", F.lit("\\u00"))
    parsed = feed.where(may_delete).select(F.explode(F.array(F.try_parse_json("value"))).alias("_v"))
    return parsed.select(deleted_post_id(F.col("_v")).alias("post_id")).where("post_id IS NOT NULL")


def purge_deleted(feed: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """The feed lines, unchanged, without any copy of a post that a delete notice names.

    Notices count wherever they land, before or after the post. ``deleted``
    holds their ``post_id`` where it is stored already; a stored table that is
    small spares the shuffle of the feed. Lines without an integer id, notices
    among them, stay.
    """
    # Not grouped on the way: Spark splits a key that many lines share, or lack, only in a join of plain shuffles.
    deleted = deleted_posts(feed) if deleted is None else deleted
    parsed = feed.select("*", F.explode(F.array(F.try_parse_json("value"))).alias("_v"))
    lines = parsed.select(*feed.columns, post_fields(F.col("_v"))[0])
    return lines.join(deleted, "post_id", "left_anti").select(*feed.columns)


STAGED_SCHEMA = (
    "post_id BIGINT, ts_us BIGINT, text STRING, landed_at TIMESTAMP, value STRING, source_file STRING, "
    "reason STRING, outcome STRING"
)


def staged_feed(feed: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Labelled feed lines that matter downstream: tracked posts and rejected lines.

    Only rejected lines keep the raw line and its file; tracked posts keep
    their fields. ``outcome`` is ``tracked`` or ``rejected``.
    """
    labelled = classify_feed(feed)
    rejected = F.col("reason").isNotNull()
    outcome = F.when(rejected, F.lit("rejected")).when(is_tracked(F.col("text"), watchlist), F.lit("tracked"))
    return labelled.select(
        "post_id", "ts_us", "text", "landed_at",
        F.when(rejected, F.col("value")).alias("value"),
        F.when(rejected, F.col("source_file")).alias("source_file"),
        "reason",
        outcome.alias("outcome"),
    ).where(F.col("outcome").isNotNull())
