"""Approximate answers in one pass with bounded memory per task.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's mergeable quantile summaries (``percentile_approx``), heavy hitters a
frequent-items sketch (``approx_top_k``); all aggregate partially on each task
and merge small sketches after the shuffle.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.epoch import MICROS_PER_SECOND, epoch_micros, floor_div, hour_start, seconds_between, utc_date

# Relative standard error of the distinct-count sketches: 1%, so 5% is five sigmas.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Items a frequent-items sketch tracks: counts are off by at most 0.04% of all occurrences.
TRACKED_ITEMS = 10_000


def approx_distinct_authors_per_tag(watched: DataFrame) -> DataFrame:
    """Estimated distinct authors per folded watched tag and UTC date of the event."""
    rows = watched.where(F.col("ts_us").isNotNull() & F.col("user_id").isNotNull())
    day = utc_date(floor_div(F.col("ts_us"), MICROS_PER_SECOND))
    return rows.groupBy(F.col("folded").alias("tag"), day.alias("dt")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est_authors")
    )


def approx_distinct_hashtags_per_hour(hashtags: DataFrame) -> DataFrame:
    """Estimated distinct folded hashtags per UTC event hour."""
    rows = hashtags.where(F.col("ts_us").isNotNull())
    return rows.groupBy(hour_start(F.col("ts_us")).alias("hour_start")).agg(
        F.approx_count_distinct("hashtag", DISTINCT_RSD).cast("double").alias("est_hashtags")
    )


def approx_top_hashtags(hashtags: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Hashtags holding about ``report_share`` or more of all hashtag occurrences, with estimated counts.

    One aggregation gives the candidates, at most ``1 / report_share`` of
    them, and the number of all occurrences.
    """
    k = ceil(1 / report_share)
    top = hashtags.agg(F.expr(f"approx_top_k(hashtag, {k}, {TRACKED_ITEMS})").alias("top"), F.count("hashtag").alias("n"))
    return (
        top.select("n", F.explode("top").alias("x"))
        .where(F.col("x.count") >= F.lit(report_share) * F.col("n"))
        .select(F.col("x.item").alias("hashtag"), F.col("x.count").cast("double").alias("est_total"))
    )


def approx_arrival_lag_quantiles(posts: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of arrival lag per UTC event hour."""
    rows = posts.where(F.col("ts_us").isNotNull())
    lag = seconds_between(epoch_micros(F.col("landed_at")), F.col("ts_us"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy(hour_start(F.col("ts_us")).alias("hour_start")).agg(q.alias("_q"))
    return agg.select("hour_start", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def approx_window_count_quantiles(folded_counts: DataFrame) -> DataFrame:
    """Per tag: the number of windows with mentions and estimated 50/95/99th percentile counts."""
    q = F.percentile_approx(F.col("total").cast("double"), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = folded_counts.groupBy(F.col("word").alias("tag")).agg(F.count(F.lit(1)).alias("windows"), q.alias("_q"))
    return agg.select(
        "tag", "windows", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p95", "p99"])]
    )
