"""Trends over time: hourly linear fits, spikes over the recent level, short forecasts.

All three work on aggregated counts (one row per tag and time bucket), whose
size is set by the time span and the watchlist, not by the number of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.epoch import window_end_for_time
from tagpulse.sources.watchlist import Watchlist


def tag_hourly_trend(folded_counts: DataFrame, span_start: int, hours: int) -> DataFrame:
    """Least-squares line through each tag's hourly counts over ``hours`` hours from ``span_start``.

    ``folded_counts`` holds ``window_start`` (epoch seconds), ``word`` and
    ``total``. Hours without counts are zeros; the fit uses the closed form
    from sums, so the zero hours never have to be materialised.
    """
    h = F.call_function("div", F.col("window_start") - F.lit(span_start), F.lit(3600))
    hourly = (
        folded_counts.where((F.col("window_start") >= span_start) & (F.col("window_start") < span_start + hours * 3600))
        .groupBy(F.col("word").alias("tag"), h.alias("h"))
        .agg(F.sum("total").cast("double").alias("y"))
    )
    n = float(hours)
    sum_h = n * (n - 1) / 2
    sum_hh = (n - 1) * n * (2 * n - 1) / 6
    sums = hourly.groupBy("tag").agg(
        F.sum("y").alias("sy"), F.sum(F.col("h") * F.col("y")).alias("shy"), F.sum(F.col("y") * F.col("y")).alias("syy")
    )
    sxx = sum_hh - sum_h * sum_h / n
    sxy = F.col("shy") - F.lit(sum_h) * F.col("sy") / F.lit(n)
    syy = F.col("syy") - F.col("sy") * F.col("sy") / F.lit(n)
    slope = sxy / F.lit(sxx)
    intercept = (F.col("sy") - slope * F.lit(sum_h)) / F.lit(n)
    r2 = F.when(syy > 1e-12, sxy * sxy / (F.lit(sxx) * syy))
    return sums.select("tag", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


def tag_spike_windows(
    folded_counts: DataFrame,
    lookback_windows: int = 30,
    size_seconds: int = 10,
    ratio: float = 3.0,
    sigmas: float = 3.0,
    min_total: int = 5,
) -> DataFrame:
    """Windows whose count jumps far above the tag's level over the preceding windows.

    The baseline covers the ``lookback_windows`` windows before each window,
    counting windows without mentions as zero. It is computed without a
    window function over a whole tag: each window's count is sent to the
    ``lookback_windows`` windows that follow it (a bounded fan-out) and summed
    per tag and window, so a tag holding most mentions is still spread over
    the cluster by window. A window is a spike when its total is at least
    ``min_total``, at least ``ratio`` times the baseline mean and more than
    ``sigmas`` standard deviations above it.
    """
    offsets = F.sequence(F.lit(1), F.lit(lookback_windows))
    sent = folded_counts.select(
        "word",
        F.explode(offsets).alias("_k"),
        F.col("total").cast("double").alias("_y"),
        "window_start",
    ).select("word", (F.col("window_start") + F.col("_k") * size_seconds).alias("window_start"), "_y")
    baseline = sent.groupBy("word", "window_start").agg(
        F.sum("_y").alias("_s1"), F.sum(F.col("_y") * F.col("_y")).alias("_s2")
    )
    k = F.lit(float(lookback_windows))
    joined = folded_counts.join(baseline, ["word", "window_start"], "left")
    mean = F.coalesce(F.col("_s1"), F.lit(0.0)) / k
    stats = joined.select(
        "window_start", "window_end", "word", "total", mean.alias("baseline"),
        (F.coalesce(F.col("_s2"), F.lit(0.0)) / k).alias("_m2"),
    )
    std = F.sqrt(F.greatest(F.col("_m2") - F.col("baseline") * F.col("baseline"), F.lit(0.0)))
    flagged = stats.withColumn("baseline_std", std).withColumn(
        "score", (F.col("total") - F.col("baseline")) / F.greatest(F.col("baseline_std"), F.lit(1.0))
    )
    spike = (
        (F.col("total") >= min_total)
        & (F.col("total") >= F.lit(ratio) * F.col("baseline"))
        & (F.col("total") > F.col("baseline") + F.lit(sigmas) * F.col("baseline_std"))
    )
    return flagged.where(spike).select(
        "window_start", "window_end", F.col("word").alias("tag"), "total", "baseline", "baseline_std", "score"
    )


def window_count_forecast(
    history: DataFrame, watchlist: Watchlist, horizon: int = 6, alpha: float = 0.01, step: int = 10
) -> DataFrame:
    """Forecast each watched name's next ``horizon`` window counts from the stored history.

    Stored records go to the window end ``e`` with ``e - step < time <= e``.
    The forecast starts after the latest stored window of any watched name
    (the history's "now"), so a name that went quiet is not forecast from its
    last burst. Per name, the level is an exponentially weighted mean over
    every window from its first stored window to now, missing windows
    counting as zeros; the weights ``(1 - alpha)^age`` are summed in closed
    form, so the zero windows are never materialised. The forecast is flat at
    that level, next to the mean count of the same time-of-day slot over the
    stored days.
    """
    names = watchlist.topic_list
    per_window = (
        history.where(F.col("time").isNotNull() & F.col("name").isin(names) & F.col("count").isNotNull())
        .groupBy("name", window_end_for_time(F.col("time"), step).alias("window_end"))
        .agg(F.sum("count").cast("double").alias("y"))
    )
    now = per_window.agg(F.max("window_end")).scalar()
    first = per_window.groupBy("name").agg(F.min("window_end").alias("first_end"))
    joined = per_window.join(first, "name")
    decay = 1.0 - alpha
    age = (now - F.col("window_end")) / F.lit(float(step))
    slots_per_day = 86_400 // step
    slot = F.pmod(F.call_function("div", F.col("window_end"), F.lit(step)), F.lit(slots_per_day))
    level = joined.groupBy("name", "first_end").agg(F.sum(F.col("y") * F.pow(F.lit(decay), age)).alias("_num"))
    windows = (now - F.col("first_end")) / F.lit(float(step)) + F.lit(1.0)
    level = level.select(
        "name",
        (F.col("_num") * F.lit(alpha) / (F.lit(1.0) - F.pow(F.lit(decay), windows))).alias("level"),
        (windows / F.lit(float(slots_per_day))).alias("_days"),
        now.alias("_now"),
    )
    slot_sums = joined.groupBy("name", slot.alias("slot")).agg(F.sum("y").alias("_slot_sum"))
    ahead = level.select(
        "name", "level", "_days",
        F.explode(F.sequence(F.col("_now") + step, F.col("_now") + horizon * step, F.lit(step))).alias("window_end"),
    )
    ahead = ahead.withColumn("slot", F.pmod(F.call_function("div", F.col("window_end"), F.lit(step)), F.lit(slots_per_day)))
    return ahead.join(slot_sums, ["name", "slot"], "left").select(
        "name",
        "window_end",
        F.col("level").alias("forecast"),
        (F.coalesce(F.col("_slot_sum"), F.lit(0.0)) / F.greatest(F.ceil(F.col("_days")), F.lit(1))).alias("same_slot_mean"),
    )


def tag_activity_sessions(folded_counts: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Bursts of each tag's activity: runs of windows with mentions separated by quiet gaps.

    A session grows while the next window with mentions starts within ``gap``
    of the previous one. Sessions are built from the per-window counts, which
    are already aggregated, so each tag's input is bounded by its active
    windows rather than by its mentions. Windows some 285,000 years away from
    1970, beyond which a TIMESTAMP ends, share one session on either side.
    """
    held = F.greatest(F.least("window_start", F.lit(9 * 10**12)), F.lit(-9 * 10**12))
    timed = folded_counts.withColumn("_ts", F.timestamp_seconds(held))
    sessions = timed.groupBy(F.col("word").alias("tag"), F.session_window("_ts", gap).alias("_s")).agg(
        F.min("window_start").alias("session_start"),
        F.max("window_end").alias("session_end"),
        F.sum("total").alias("mentions"),
        F.count(F.lit(1)).alias("active_windows"),
        F.max("total").alias("peak_window_total"),
    )
    return sessions.drop("_s")
