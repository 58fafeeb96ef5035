"""Spikes against a brute-force scan, forecasts on series with known answers."""

import math
import os

import pytest

from tagpulse.operators import trends as R
from tagpulse.plans import analytics
from tagpulse.sources.watchlist import Watchlist


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_spike_windows_match_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    by_tag = {}
    for r in analytics._folded_counts(spark, root).collect():
        by_tag.setdefault(r.word, {})[r.window_start] = r.total
    expected = {}
    for tag, series in by_tag.items():
        for w, y in series.items():
            prev = [series.get(w - 10 * k, 0) for k in range(1, 31)]
            mean = sum(prev) / 30
            sd = math.sqrt(max(sum(p * p for p in prev) / 30 - mean * mean, 0.0))
            if y >= 5 and y >= 3 * mean and y > mean + 3 * sd:
                expected[(tag, w)] = mean
    got = {(r.tag, r.window_start): r.baseline for r in analytics.tag_spike_windows(spark, root).collect()}
    assert set(got) == set(expected)
    assert all(math.isclose(got[k], expected[k], abs_tol=1e-9) for k in got)


def test_spike_on_a_quiet_tag(spark):
    rows = [(t, t + 10, "#A", 1) for t in range(0, 300, 10)] + [(300, 310, "#A", 9), (0, 10, "#B", 7)]
    counts = spark.createDataFrame(rows, "window_start bigint, window_end bigint, word string, total bigint")
    got = {(r.tag, r.window_start) for r in R.tag_spike_windows(counts).collect()}
    assert got == {("#A", 300), ("#B", 0)}


def test_forecast_of_a_steady_series(spark):
    wl = Watchlist.from_tags(["#A"])
    rows = [(f"id{t}", "A", 4, t) for t in range(100, 100 + 10 * 500, 10)]
    history = spark.createDataFrame(rows, "_id string, name string, count bigint, time bigint")
    got = R.window_count_forecast(history, wl, horizon=3).orderBy("window_end").collect()
    last = 100 + 10 * 499
    assert [r.window_end for r in got] == [last + 10, last + 20, last + 30]
    assert all(math.isclose(r.forecast, 4.0, rel_tol=1e-9) for r in got)


def test_forecast_counts_missing_windows_as_zero(spark):
    wl = Watchlist.from_tags(["#A"])
    # Counts of 10 on every other window: the level settles near 5.
    rows = [(f"id{t}", "A", 10, t) for t in range(0, 20_000, 20)] + [("last", "A", 10, 20_000)]
    history = spark.createDataFrame(rows, "_id string, name string, count bigint, time bigint")
    got = R.window_count_forecast(history, wl, horizon=1, alpha=0.01).collect()
    assert len(got) == 1 and 4.5 < got[0].forecast < 5.5


def test_forecast_beats_zero_on_held_out_windows(spark):
    from tagpulse.plans.common import tag_history, watchlist

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    history = tag_history(spark, root).where("time IS NOT NULL AND count IS NOT NULL").cache()
    wl = watchlist(spark, root)
    rows = history.select("name", "count", "time").collect()
    # Twelve cut points two hours apart, each followed by ten minutes of held-out windows.
    cuts = [1712923200 + k * 2 * 3600 + 1234 for k in range(12)]
    ours, zero = 0.0, 0.0
    for cut in cuts:
        forecast = R.window_count_forecast(history.where(f"time <= {cut}"), wl, horizon=60).collect()
        for f in forecast:
            actual = sum(r["count"] for r in rows if r.name == f.name and f.window_end - 10 < r.time <= f.window_end)
            ours += (f.forecast - actual) ** 2
            zero += actual**2
    history.unpersist()
    # The level estimates the mean count, so it must beat the zero forecast in squared error.
    assert zero > 0 and ours < zero
