"""Large, odd and quiet inputs give whole results."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import cooccurrence, ranges, relay
from tagpulse.plans import analytics, chain, common, feed, streams
from tagpulse.sources.tables import read_table, stream_table
from tagpulse.streaming import jobs


def test_streams_read_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    root = str(tmp_path / "tables")
    for name in ("feed_lines", "relay_lines", "watchlist"):
        read_table(spark, sf001, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    assert sorted(streams.ingest_feed_stream(spark, root).collect()) == sorted(feed.ingest_feed(spark, sf001).collect())
    counts = streams.live_tag_counts(spark, root)
    assert sorted(counts.collect()) == sorted(streams.live_tag_counts(spark, sf001).collect())
    assert not counts.isEmpty()


def test_a_stream_without_watched_tags_gives_no_rows(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "relay_lines").limit(20).withColumn("line", F.lit("nothing to count"))
    lines.write.parquet(str(tmp_path / "in" / "relay_lines.parquet"))
    stream, wl = stream_table(spark, str(tmp_path / "in"), "relay_lines"), common.watchlist(spark, sf001)
    out, work = str(tmp_path / "live"), str(tmp_path / "work")
    jobs.live_tag_counts(stream, wl, out, f"{work}/live").awaitTermination()
    assert jobs.published_counts(spark, out).isEmpty()
    jobs.per_batch_tag_counts(stream, wl, f"{out}-batches", f"{work}/batches").awaitTermination()
    assert jobs.batch_counts(spark, f"{out}-batches").isEmpty()


def test_components_follow_long_chains(spark):
    sets = spark.createDataFrame([([f"#{i:03}", f"#{i + 1:03}"], 1) for i in range(60)], "tags ARRAY<STRING>, rows BIGINT")
    assert {(r.component, r["size"]) for r in cooccurrence.connected_components(sets).collect()} == {("#000", 61)}


def test_a_post_of_any_length_stays_whole(spark):
    """Made-up lines: one post of 25,000 lines, one of a single line, one without an arrival time."""
    lines = spark.range(25_000).select(F.lit("a").alias("line"), F.timestamp_micros(F.col("id") + 9_990).alias("received_at"))
    other = spark.sql("SELECT 'b' AS line, timestamp_micros(1000000) AS received_at UNION ALL SELECT 'c', NULL")
    posts = relay.relay_posts(lines.unionByName(other))
    assert sorted((r.lines, r.text[:1], r.received_at is None) for r in posts.collect()) == [
        (1, "b", False), (1, "c", True), (25_000, "a", False),
    ]


def test_a_stream_on_an_interval_takes_up_new_files(spark, sf001, tmp_path):
    lines, wl = read_table(spark, sf001, "relay_lines"), common.watchlist(spark, sf001)
    middle = lines.select(F.timestamp_seconds(F.median(F.unix_seconds("received_at")))).first()[0]
    early, late = lines.where(F.col("received_at") < middle), lines.where(F.col("received_at") >= middle)
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    early.coalesce(1).write.parquet(f"{folder}/relay_lines-1.parquet")
    # Both folders exist when the stream starts; the second gets its lines while it runs.
    late.where("false").write.parquet(f"{folder}/relay_lines-2.parquet")
    query = jobs.live_tag_counts(stream_table(spark, folder, "relay_lines"), wl, out, str(tmp_path / "ck"), trigger="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and not jobs.published_counts(spark, out).isEmpty()
        late.coalesce(1).write.mode("append").parquet(f"{folder}/relay_lines-2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(jobs.published_counts(spark, out).collect()) == sorted(streams.live_tag_counts(spark, sf001).collect())


WINDOWED_JOBS = [
    (feed, "post_time_windows late_posts arrival_lag_by_hour windowed_tag_counts windowed_tag_counts_folded"),
    (feed, "window_counts_ordered window_preview distinct_posts_per_tag tag_share_per_window"),
    (analytics, "arrival_vs_event_window_shift all_hashtag_counts top_hashtags_per_hour trending_hashtags hashtag_first_seen"),
    (analytics, "tag_author_retention tag_totals_without_bots tag_hourly_trend tag_activity_sessions"),
    (analytics, "approx_distinct_authors_per_tag approx_distinct_hashtags_per_hour approx_arrival_lag_quantiles"),
    (chain, "feed_to_totals"),
    (streams, "feed_to_totals_stream tag_counts_after_deletions"),
]


@pytest.fixture(scope="module")
def far_times(spark, sf001, tmp_path_factory):
    """Made-up posts at both ends of what 64 bits hold, beside an ordinary one."""
    root = str(tmp_path_factory.mktemp("far"))
    posts = [
        json.dumps({"id": i, "ts_us": ts_us, "user": {"id": i}, "text": "#VRN"})
        for i, ts_us in enumerate([-(2**63), 2**63 - 1, 1712923200000000])
    ]
    lines = read_table(spark, sf001, "feed_lines").limit(1)
    lines.select(F.explode(F.array(*map(F.lit, posts))).alias("value"), "landed_at", "source_file").write.parquet(
        f"{root}/feed_lines.parquet"
    )
    read_table(spark, sf001, "watchlist").write.parquet(f"{root}/watchlist.parquet")
    return root


@pytest.mark.parametrize("module,name", [(module, name) for module, names in WINDOWED_JOBS for name in names.split()])
def test_event_times_at_both_ends(spark, far_times, module, name):
    assert getattr(module, name)(spark, far_times).collect()


def test_windows_at_both_ends(spark, far_times):
    found = {r.ts_us: r.window_start for r in feed.post_time_windows(spark, far_times).collect()}
    assert found == {ts_us: ts_us // 10**7 * 10 for ts_us in found} and len(found) == 3


def test_totals_of_random_ranges(spark):
    """Made-up records, some at equal times, without a count or before the epoch."""
    rng = random.Random(5)
    records = [(rng.choice("ab"), rng.choice([None, 1, 5]), rng.randrange(-300, 900)) for _ in range(80)]
    table = spark.createDataFrame(records, "name STRING, count BIGINT, time BIGINT")
    wanted = [(i, start, start + rng.choice([-1, 0, 1, 7, 300, 2000])) for i, start in enumerate(rng.sample(range(-400, 900), 60))]
    requests = spark.createDataFrame(wanted, "id INT, start BIGINT, end BIGINT")
    levels = ranges.levels_for(requests)
    want = set()
    for i, start, end in wanted:
        inside = [(name, count or 0) for name, count, time in records if start <= time <= end]
        want |= {(i, start, end, name, sum(n for x, n in inside if x == name)) for name, _ in inside}
    found = ranges.many_range_totals(requests, ranges.block_sums(table, levels), levels).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert requests.select(F.max(F.size(ranges.range_blocks(F.col("start"), F.col("end"), levels)))).first()[0] <= 2 * levels
