"""Who follows watched tags over time, and which other hashtags come with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.epoch import MICROS_PER_SECOND, floor_div, utc_date
from tagpulse.functions.text import fold, is_hashtag, token_array
from tagpulse.sources.watchlist import Watchlist
from tagpulse.sources.workspace import checkpoint_root


def tag_audience_overlap(watched: DataFrame) -> DataFrame:
    """Per pair of watched tags: their authors, those who mention both, and the Jaccard index.

    Authors are first reduced to their sets of tags, so pairs are formed within
    a set that is at most as long as the watchlist.
    """
    sets = watched.where("user_id IS NOT NULL").groupBy("user_id").agg(F.sort_array(F.collect_set("folded")).alias("tags"))
    groups = sets.groupBy("tags").agg(F.count("*").alias("n"))
    single = groups.select("n", F.explode("tags").alias("tag")).groupBy("tag").agg(F.sum("n").alias("authors"))
    # One row per watched tag, each with the list of all of them.
    every = single.withColumn("others", F.collect_list(F.struct("tag", "authors")).over(Window.partitionBy()))
    pairs = every.select(F.col("tag").alias("tag_a"), F.col("authors").alias("authors_a"), F.explode("others").alias("b"))
    pairs = pairs.select("tag_a", F.col("b.tag").alias("tag_b"), "authors_a", F.col("b.authors").alias("authors_b"))
    shared = (
        groups.select("n", "tags", F.explode("tags").alias("tag_a"))
        .select("n", "tag_a", F.explode("tags").alias("tag_b")).where("tag_a < tag_b")
        .groupBy("tag_a", "tag_b").agg(F.sum("n").alias("both"))
    )
    both = F.coalesce("both", F.lit(0))
    return pairs.where("tag_a < tag_b").join(shared, ["tag_a", "tag_b"], "left").select(
        "tag_a", "tag_b", "authors_a", "authors_b", both.alias("authors_both"),
        (both / (F.col("authors_a") + F.col("authors_b") - both)).alias("jaccard"),
    )


def tag_author_retention(watched: DataFrame) -> DataFrame:
    """Per watched tag and first day of its authors: how many mention it on each later day."""
    day = utc_date(floor_div(F.col("ts_us"), MICROS_PER_SECOND))
    days = (
        watched.where("user_id IS NOT NULL AND ts_us IS NOT NULL")
        .groupBy(F.col("folded").alias("tag"), "user_id").agg(F.collect_set(day).alias("days"))
        .select("tag", F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
        .groupBy("tag", "first_day", "day").agg(F.count("*").alias("authors"))
    )
    started = F.max(F.when(F.col("day") == F.col("first_day"), F.col("authors")))
    return days.withColumn("share", F.col("authors") / started.over(Window.partitionBy("tag", "first_day")))


def round_the_clock_accounts(posts: DataFrame, hours: int = 20) -> DataFrame:
    """The ``user_id`` of accounts that post in at least ``hours`` different hours of one UTC date."""
    hour = floor_div(F.col("ts_us"), 3_600 * MICROS_PER_SECOND)
    timed = posts.where("user_id IS NOT NULL AND ts_us IS NOT NULL")
    # One bit per hour keeps what tasks pass on the same size for every account.
    seen = F.bit_or(F.call_function("shiftleft", F.lit(1), F.pmod(hour, F.lit(24)).cast("int")))
    days = timed.groupBy("user_id", floor_div(hour, 24).alias("day")).agg(F.bit_count(seen).alias("hours"))
    return days.where(F.col("hours") >= hours).select("user_id").distinct()


def tag_totals_without_bots(watched: DataFrame, bots: DataFrame) -> DataFrame:
    """Each watched tag's mentions, all of them and those by accounts other than ``bots``."""
    by_author = watched.groupBy(F.col("folded").alias("tag"), "user_id").agg(F.count("*").alias("total"))
    marked = by_author.join(bots.withColumn("bot", F.lit(True)), "user_id", "left")
    others = F.when(F.col("bot").isNull(), F.col("total")).otherwise(0)
    return marked.groupBy("tag").agg(F.sum("total").alias("total"), F.sum(others).alias("without_bots"))


def watchlist_suggestions(posts: DataFrame, watchlist: Watchlist, min_shared: int = 5) -> DataFrame:
    """Unwatched hashtags that share posts with a watched tag more often than chance.

    ``lift`` is the share of a tag's posts that hold the hashtag over its share
    of all posts. Posts, tags, hashtags and pairs are counted in one pass.
    """
    hashtags = F.array_distinct(
        F.transform(F.filter(token_array(F.col("text")), lambda w: is_hashtag(w) & (w != "#")), fold)
    )
    sets = posts.select(F.explode(F.array(hashtags)).alias("found")).select(
        F.filter("found", lambda w: w.isin(watchlist.upper_tags)).alias("tags"),
        F.filter("found", lambda w: ~w.isin(watchlist.upper_tags)).alias("others"),
    )
    # An empty string stands for any tag or any hashtag, so "" with "" counts all posts.
    anything = F.array(F.lit(""))
    checkpoint_root(posts.sparkSession)
    counts = (
        sets.select(F.explode(F.concat(anything, "tags")).alias("tag"), "others")
        .select("tag", F.explode(F.concat(anything, "others")).alias("hashtag"))
        .groupBy("tag", "hashtag").agg(F.count("*").alias("n")).checkpoint()
    )
    total = counts.where("tag = '' AND hashtag = ''").select("n").scalar()
    per_tag = counts.where("tag <> '' AND hashtag = ''").select("tag", F.col("n").alias("tag_posts"))
    per_hashtag = counts.where("tag = '' AND hashtag <> ''").select("hashtag", F.col("n").alias("posts"))
    pairs = counts.where("tag <> '' AND hashtag <> ''").where(F.col("n") >= min_shared).withColumnRenamed("n", "shared")
    joined = pairs.join(per_tag, "tag").join(per_hashtag, "hashtag").withColumn("total", total)
    # Products of two counts are compared exactly.
    whole = {name: F.col(name).cast("decimal(19,0)") for name in ("shared", "total", "tag_posts", "posts")}
    return joined.where(whole["shared"] * whole["total"] > whole["tag_posts"] * whole["posts"]).select(
        "tag", "hashtag", "shared", "posts",
        (F.col("shared").cast("double") * F.col("total") / (F.col("tag_posts").cast("double") * F.col("posts"))).alias("lift"),
    )
