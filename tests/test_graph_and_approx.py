"""The co-mention graph against brute force, and approximate answers against exact ones."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import duckdb_rows
from tagpulse.operators import cooccurrence as C
from tagpulse.plans import analytics
from tagpulse.plans.feed import FEED_CTE

LANDED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Posts made up for the test: two linked groups, a repeated post, a tag seen alone,
# a tag written twice in one post, and posts with no hashtag at all.
TEXTS = [
    "#a #b",
    "#a #b",
    "#b #c #C",
    "#d #e",
    "#lonely",
    "# #x",
    "#x",
    "no tags here",
    None,
    "#f #g #h #f",
]


def posts_of(spark, texts):
    rows = [(i, None, None, None, t, LANDED) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "post_id bigint, ts_us bigint, user_id bigint, lang string, text string, landed_at timestamp")


def brute_force(texts, damping=0.85):
    sets = []
    for t in texts:
        if t is None:
            continue
        words = [w for w in t.replace("\r", " ").replace("\n", " ").split(" ") if w.startswith("#") and w != "#"]
        tags = sorted({w.upper() for w in words})
        if tags:
            sets.append(tags)
    tags = sorted({t for s in sets for t in s})
    idx = {t: i for i, t in enumerate(tags)}
    n = len(tags)
    weights = np.zeros((n, n))
    for s in sets:
        for a in s:
            for b in s:
                if a != b:
                    weights[idx[a], idx[b]] += 1
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for s in sets:
        for b in s[1:]:
            ra, rb = find(idx[s[0]]), find(idx[b])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in tags:
        groups.setdefault(find(idx[t]), []).append(t)
    components = {t: (min(g), len(g)) for g in groups.values() for t in g}
    deg = weights.sum(axis=1)
    score = np.full(n, 1.0 / n)
    for _ in range(5000):
        x = np.where(deg > 0, score / np.where(deg > 0, deg, 1.0), 0.0)
        new = (1 - damping) / n + damping * (weights.T @ x + score[deg == 0].sum() / n)
        done = np.abs(new - score).sum() < 1e-15
        score = new
        if done:
            break
    return components, {t: score[idx[t]] for t in tags}, sets


def test_components_and_pagerank_match_brute_force(spark):
    components, scores, sets = brute_force(TEXTS)
    tag_sets = C.tag_sets(posts_of(spark, TEXTS), C.hashtag_keep)
    got = {r.hashtag: (r.component, r.size) for r in C.connected_components(tag_sets).collect()}
    assert got == components
    ranked = {r.tag: r.score for r in C.pagerank(tag_sets).collect()}
    assert set(ranked) == set(scores)
    assert max(abs(ranked[t] - scores[t]) for t in scores) < 1e-9
    assert math.isclose(sum(ranked.values()), 1.0, abs_tol=1e-9)


def test_watched_pairs_count_posts_once_per_pair(spark):
    from tagpulse.sources.watchlist import Watchlist

    wl = Watchlist.from_tags(["#A", "#B", "#C"])
    sets = C.tag_sets(posts_of(spark, TEXTS), C.watched_keep(wl))
    got = {(r.tag_a, r.tag_b): r.posts for r in C.tag_pairs(sets).collect()}
    assert got == {("#A", "#B"): 2, ("#B", "#C"): 1}


def hashtag_rows(root):
    return duckdb_rows(
        root,
        "WITH " + FEED_CTE.strip() + ", h AS (SELECT rid, ts_us, upper(word) AS hashtag FROM tokens "
        "WHERE starts_with(word, '#') AND word <> '#') SELECT rid, ts_us, hashtag FROM h",
    )[1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_graph_jobs_on_tables(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    by_row = {}
    for rid, _, tag in hashtag_rows(root):
        by_row.setdefault(rid, set()).add(tag)
    texts = [" ".join(sorted(s)) for s in by_row.values()]
    components, scores, _ = brute_force(texts)
    got = {r.hashtag: (r.component, r.size) for r in analytics.tag_cooccurrence_components(spark, root).collect()}
    assert got == components
    ranked = analytics.tag_cooccurrence_rank(spark, root).collect()
    assert max(abs(r.score - scores[r.hashtag]) for r in ranked) < 1e-9
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(ranked) + 1))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert all(a.score >= b.score - 1e-12 for a, b in zip(by_rank, by_rank[1:]))


def within_rank_error(values, q, estimate, slack=0.01):
    values = sorted(values)
    n = len(values)
    lo = max(1, min(n, math.floor((q - slack) * n)))
    hi = max(1, min(n, math.ceil((q + slack) * n)))
    return values[lo - 1] - 1e-9 <= estimate <= values[hi - 1] + 1e-9


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approximate_answers_within_bounds(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    hashtags = hashtag_rows(root)
    exact_hours = {}
    for _, ts_us, tag in hashtags:
        if ts_us is not None:
            exact_hours.setdefault(ts_us // 3_600_000_000, set()).add(tag)
    got = analytics.approx_distinct_hashtags_per_hour(spark, root).collect()
    assert len(got) == len(exact_hours)
    for r in got:
        exact = len(exact_hours[int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600])
        assert abs(r.est_hashtags - exact) <= 0.05 * exact

    totals = {}
    for _, _, tag in hashtags:
        totals[tag] = totals.get(tag, 0) + 1
    n = sum(totals.values())
    reported = {r.hashtag: r.est_total for r in analytics.approx_top_hashtags(spark, root).collect()}
    assert {t for t, c in totals.items() if c >= 0.01 * n} <= set(reported)
    assert all(totals[t] >= 0.005 * n for t in reported)
    assert all(abs(reported[t] - totals[t]) <= 0.005 * n for t in reported)

    lags = duckdb_rows(
        root,
        "WITH " + FEED_CTE.strip() + " SELECT ts_us // 3600000000 AS h, (epoch_us(landed_at) - ts_us) / 1e6 AS lag "
        "FROM accepted WHERE ts_us IS NOT NULL",
    )[1]
    per_hour = {}
    for h, lag in lags:
        per_hour.setdefault(h, []).append(lag)
    for r in analytics.approx_arrival_lag_quantiles(spark, root).collect():
        values = per_hour[int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600]
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert within_rank_error(values, q, est)


def test_approx_distinct_authors_within_five_percent(spark, odd):
    exact = duckdb_rows(
        odd,
        "WITH " + FEED_CTE.strip() + " SELECT folded, CAST(to_timestamp(ts_us // 1000000) AS DATE) AS dt, "
        "count(DISTINCT user_id) FROM watched WHERE ts_us IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2",
    )[1]
    expected = {(t, d): c for t, d, c in exact}
    got = analytics.approx_distinct_authors_per_tag(spark, odd).collect()
    assert len(got) == len(expected)
    for r in got:
        c = expected[(r.tag, r.dt)]
        assert abs(r.est_authors - c) <= 0.05 * c


def test_window_quantiles_within_rank_error(spark, odd):
    counts = analytics._folded_counts(spark, odd).groupBy("word").agg(F.collect_list("total").alias("t")).collect()
    per_tag = {r.word: r.t for r in counts}
    for r in analytics.approx_window_count_quantiles(spark, odd).collect():
        values = per_tag[r.tag]
        assert r.windows == len(values)
        for q, est in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert within_rank_error(values, q, est)
