"""Streams give the batch answer however the input is split and however often they restart."""

import datetime as dt
import json
import os
import random
import shutil
import tempfile
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oracle import assert_same_rows, duckdb_rows, spark_rows
from tagpulse.plans import feed, messages, streams
from tagpulse.plans.common import watchlist
from tagpulse.sources.tables import stream_table
from tagpulse.sources.watchlist import Watchlist
from tagpulse.streaming import jobs as S
from tagpulse.streaming import window_store
from tagpulse.streaming.consumed import is_new, with_offsets


def land_in_parts(source_root: str, table: str, order_by: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files in arrival order, with increasing modification times."""
    data = pq.read_table(os.path.join(source_root, f"{table}.parquet")).sort_by(order_by)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return folder, paths


def hide(paths):
    """Move landed files out of sight, to land them later."""
    hidden = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    moved = []
    for p in paths:
        target = os.path.join(hidden, os.path.basename(p))
        os.rename(p, target)
        moved.append((target, p))
    return moved


def land(moved):
    for i, (hidden, target) in enumerate(moved):
        os.rename(hidden, target)
        os.utime(target, (1_800_000_000 + i, 1_800_000_000 + i))


def test_ingest_stream_survives_restarts_and_replays(spark, odd):
    folder, paths = land_in_parts(odd, "feed_lines", "landed_at", 6)
    later = hide(paths[3:])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = watchlist(spark, odd)

    def run():
        for query in S.ingest_feed_stream(stream_table(spark, folder, "feed_lines", 1), wl, out, f"{out}/checkpoint"):
            query.awaitTermination()

    run()
    land(later)
    run()
    # Forget the last commit, as a crash after writing but before committing would:
    # the batch is run again with the same id and its rows must not appear twice.
    commits = sorted(int(n) for n in os.listdir(f"{out}/checkpoint/staged/commits") if n.isdigit())
    os.remove(f"{out}/checkpoint/staged/commits/{commits[-1]}")
    crc = f"{out}/checkpoint/staged/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    run()
    run()
    tracked = S.tracked_posts(spark, out)
    assert_same_rows(tracked, odd, feed.INGEST_FEED_SQL)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert_same_rows(quarantine, odd, feed.REJECTED_POSTS_SQL)
    lines = spark.read.text(f"{out}/lines")
    _, tracked_rows = spark_rows(tracked)
    assert lines.count() == sum(len(r[2].split("\n")) for r in tracked_rows)


def test_live_counts_survive_restarts(spark, odd):
    folder, paths = land_in_parts(odd, "relay_lines", "received_at", 5)
    later = hide(paths[2:])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = watchlist(spark, odd)

    def run():
        lines = stream_table(spark, folder, "relay_lines", 1)
        S.live_tag_counts(lines, wl, f"{out}/topics", f"{out}/checkpoint").awaitTermination()

    run()
    land(later)
    run()
    run()
    assert_same_rows(S.published_counts(spark, f"{out}/topics"), odd, streams.LIVE_TAG_COUNTS_SQL)


def test_stored_live_counts_take_up_lines_that_land_between_and_during_runs(spark, odd):
    folder, paths = land_in_parts(odd, "relay_lines", "received_at", 4)
    last, later = hide(paths[3:]), hide(paths[1:3])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = watchlist(spark, odd)

    def start(trigger=None):
        lines = stream_table(spark, folder, "relay_lines", 1)
        return S.live_tag_counts(lines, wl, f"{out}/topics", f"{out}/ck", trigger=trigger, history=f"{out}/history")

    start().awaitTermination()
    query = start("1 second")
    land(later)
    deadline = time.time() + 60
    while len([p for p in os.listdir(f"{out}/ck/sources/0") if p.isdigit()]) < 3 and time.time() < deadline:
        time.sleep(0.2)
    query.processAllAvailable()
    query.stop()
    land(last)
    start().awaitTermination()
    assert_same_rows(spark.read.parquet(f"{out}/history").select("name", "count", "time"), odd, streams.LIVE_COUNTS_TO_HISTORY_SQL)


def test_archive_stream_stores_each_message_once(spark, odd):
    folder, paths = land_in_parts(odd, "topic_log", "published_at", 4)
    later = hide(paths[2:])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = watchlist(spark, odd)

    def run():
        log = stream_table(spark, folder, "topic_log", 1)
        for q in S.archive_counts_stream(log, wl, f"{out}/history", f"{out}/rejects", f"{out}/checkpoint"):
            q.awaitTermination()

    run()
    land(later)
    run()
    run()
    stored = spark.read.schema(streams.HISTORY_SCHEMA).parquet(f"{out}/history")
    batch = messages.archive_counts(spark, odd)
    assert stored.count() == batch.count()
    assert stored.drop("time", "dt").exceptAll(batch.drop("time")).count() == 0
    keyed = [r for r in spark_rows(stored.select("partition", "offset", "name", "time"))[1]]
    assert len({(r[0], r[1], r[2]) for r in keyed}) == len(keyed)
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == messages.rejected_messages(spark, odd).count()


def post_line(second, text):
    ts_us = (1_704_067_200 + second) * 1_000_000
    return json.dumps({"id": second, "ts_us": ts_us, "text": text})


def test_event_time_watermark_drops_late_rows(spark):
    """Five landed files: two windows open, an out-of-order row within the watermark,
    the first windows close, a row too late, and a row that moves time on."""
    files = [
        [(1, "#VRN #VRN"), (12, "#QLX")],
        [(9, "#VRN"), (35, "#KIV")],
        [(36, "#KIV")],
        [(2, "#VRN")],
        [(120, "no tags")],
    ]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for i, rows in enumerate(files):
        df = spark.createDataFrame([(post_line(s, t), landed, f"f{i}") for s, t in rows], streams_schema())
        path = os.path.join(folder, f"tmp{i}")
        df.coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"feed_lines-{i}.parquet")
        os.rename(os.path.join(path, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = Watchlist.from_tags(["#VRN", "#QLX", "#TPZ", "#KIV"])
    S.windowed_tag_counts_stream(stream_table(spark, folder, "feed_lines", 1), wl, f"{out}/counts", f"{out}/ck").awaitTermination()
    got = {(r.window_start - 1_704_067_200, r.word, r.total) for r in spark.read.parquet(f"{out}/counts").collect()}
    assert got == {(0, "#VRN", 3), (10, "#QLX", 1), (30, "#KIV", 2)}


def streams_schema():
    return "value string, landed_at timestamp, source_file string"


@pytest.mark.parametrize("fold_case", [False, True])
def test_arrival_counts_match_batch_on_one_batch(spark, sf001, fold_case):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = watchlist(spark, sf001)
    lines = stream_table(spark, sf001, "relay_lines")
    S.live_tag_counts(lines, wl, f"{out}/topics", f"{out}/ck", fold_case=fold_case).awaitTermination()
    sql = streams.LIVE_TAG_COUNTS_FOLDED_SQL if fold_case else streams.LIVE_TAG_COUNTS_SQL
    assert_same_rows(S.published_counts(spark, f"{out}/topics"), sf001, sql)
    cols, rows = duckdb_rows(sf001, sql)
    assert rows, "the smallest scale has watched tags on the line stream"


def test_per_batch_counts_add_up_to_the_stream(spark, odd):
    folder, _ = land_in_parts(odd, "relay_lines", "received_at", 4)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = watchlist(spark, odd)
    S.per_batch_tag_counts(stream_table(spark, folder, "relay_lines", 1), wl, f"{out}/counts", f"{out}/ck").awaitTermination()
    per_batch = S.batch_counts(spark, f"{out}/counts")
    assert per_batch.select("batch_id").distinct().count() == 4
    totals = {r.word: r.t for r in per_batch.groupBy("word").agg({"total": "sum"}).withColumnRenamed("sum(total)", "t").collect()}
    _, rows = duckdb_rows(odd, "SELECT word, sum(total) FROM (" + streams.LIVE_TAG_COUNTS_SQL + ") GROUP BY word")
    assert totals == {w: t for w, t in rows}


def test_event_time_stream_restart_matches_single_run(spark, odd):
    wl = watchlist(spark, odd)
    folder, paths = land_in_parts(odd, "feed_lines", "landed_at", 6)
    single = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    S.windowed_tag_counts_stream(stream_table(spark, folder, "feed_lines", 1), wl, f"{single}/c", f"{single}/ck").awaitTermination()
    folder2, paths2 = land_in_parts(odd, "feed_lines", "landed_at", 6)
    later = hide(paths2[3:])
    split = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run():
        stream = stream_table(spark, folder2, "feed_lines", 1)
        S.windowed_tag_counts_stream(stream, wl, f"{split}/c", f"{split}/ck").awaitTermination()

    run()
    land(later)
    run()
    run()
    a = spark.read.schema(streams.COUNTS_SCHEMA).parquet(f"{single}/c")
    b = spark.read.schema(streams.COUNTS_SCHEMA).parquet(f"{split}/c")
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_chain_matches_batch_chain(spark, scale):
    from tagpulse.plans import chain

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(streams.feed_to_totals_stream(spark, root), root, chain.FEED_TO_TOTALS_SQL)


def test_live_counts_whatever_the_order_in_which_files_land(spark, odd):
    """Hours of lines land in random order over three runs; the raw log and history need no reader of their own."""
    folder, paths = land_in_parts(odd, "relay_lines", "received_at", 7)
    random.Random(2).shuffle(paths)
    second, third = hide(paths[2:4]), hide(paths[4:])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = watchlist(spark, odd)

    def run():
        lines = stream_table(spark, folder, "relay_lines", 1)
        S.live_tag_counts(lines, wl, f"{out}/topics", f"{out}/ck", history=f"{out}/history").awaitTermination()

    run()
    land(second)
    run()
    # Forget the last commit, as a crash before committing would: the batch runs again.
    last = max(int(n) for n in os.listdir(f"{out}/ck/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.rename(f"{out}/ck/commits/{name}", f"{out}/forgotten-{name}")
    land(third)
    run()
    messages = spark.read.parquet(f"{out}/topics").selectExpr(
        "CAST(CAST(key AS STRING) AS BIGINT) - 10 AS window_start", "CAST(CAST(key AS STRING) AS BIGINT) AS window_end",
        "concat('#', topic) AS word", "CAST(CAST(value AS STRING) AS BIGINT) AS total",
    )
    assert_same_rows(messages, odd, streams.LIVE_TAG_COUNTS_SQL)
    history = spark.read.parquet(f"{out}/history").select("name", "count", "time")
    assert_same_rows(history, odd, streams.LIVE_COUNTS_TO_HISTORY_SQL)


def test_streamed_chain_keeps_late_posts_and_the_last_windows(spark, odd):
    """One landed file per batch, in random order, and ranges up to the end of the feed."""
    from tagpulse.plans import chain, history

    folder, paths = land_in_parts(odd, "feed_lines", "landed_at", 5)
    for i, path in enumerate(random.Random(1).sample(paths, len(paths))):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    os.symlink(os.path.join(odd, "watchlist.parquet"), os.path.join(folder, "watchlist.parquet"))
    for start, end in ((history.RANGE_START, history.RANGE_END), (0, 10**14)):
        want = chain.feed_to_totals(spark, odd, start, end).collect()
        assert want and sorted(streams.feed_to_totals_stream(spark, folder, start, end, max_files_per_trigger=2).collect()) == sorted(want)


def test_archive_stores_a_message_once_that_lands_again_much_later(spark, odd):
    folder, paths = land_in_parts(odd, "topic_log", "published_at", 3)
    again = os.path.join(folder, "topic_log-again.parquet")
    shutil.copy(paths[0], again)
    later = hide([paths[1], again])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = watchlist(spark, odd)

    def run():
        log = stream_table(spark, folder, "topic_log", 1)
        for query in S.archive_counts_stream(log, wl, f"{out}/history", f"{out}/rejects", f"{out}/checkpoint"):
            query.awaitTermination()

    run()
    land(later)
    run()
    stored = spark.read.schema(streams.HISTORY_SCHEMA).parquet(f"{out}/history").drop("time", "dt")
    assert sorted(stored.collect()) == sorted(messages.archive_counts(spark, odd).drop("time").collect())
    assert spark.read.parquet(f"{out}/rejects").count() == messages.rejected_messages(spark, odd).count()


def test_runs_of_consumed_offsets():
    rng, seen = np.random.default_rng(1), set()
    firsts = lasts = np.zeros(0, "i8")
    for _ in range(60):
        offsets = rng.integers(0, 200, 9)
        new = is_new(offsets, firsts, lasts)
        assert sorted(offsets[new]) == sorted(set(offsets.tolist()) - seen)
        firsts, lasts = with_offsets(offsets[new], firsts, lasts)
        seen |= set(offsets.tolist())
        assert {x for a, b in zip(firsts, lasts) for x in range(a, b + 1)} == seen
        assert (firsts[1:] > lasts[:-1] + 1).all()


def test_deletions_are_taken_back_in_any_order(spark, odd):
    """Files in random order over two runs, the last batch of the first run twice.

    The feed gets made-up notices for posts that mention a watched tag, some twice.
    """
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_lines = pq.read_table(os.path.join(odd, "feed_lines.parquet"))
    named = sorted({r[0] for r in duckdb_rows(odd, feed.WATCHED_TOKENS_SQL)[1] if r[0]})[::7]
    notices = [json.dumps({"delete": {"status": {"id": i}}}) for i in [*named, *named[::3]]]
    times = feed_lines["landed_at"].take(random.Random(4).choices(range(feed_lines.num_rows), k=len(notices)))
    notices = pa.table([pa.array(notices), times, pa.array(["notices"] * len(notices))], schema=feed_lines.schema)
    pq.write_table(pa.concat_tables([feed_lines, notices]), os.path.join(root, "feed_lines.parquet"))
    os.symlink(os.path.join(odd, "watchlist.parquet"), os.path.join(root, "watchlist.parquet"))
    folder, paths = land_in_parts(root, "feed_lines", "landed_at", 4)
    random.Random(3).shuffle(paths)
    later = hide(paths[2:])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wl = watchlist(spark, odd)

    def run():
        stream = stream_table(spark, folder, "feed_lines", 1)
        S.tag_counts_after_deletions(stream, wl, f"{out}/counts", f"{out}/ck").awaitTermination()

    run()
    for name in ("1", ".1.crc"):
        os.rename(f"{out}/ck/commits/{name}", f"{out}/forgotten-{name}")
    land(later)
    run()
    counts = spark.read.parquet(f"{out}/counts")
    assert counts.where("withdrawn > 0").count() > 0
    columns = ["window_end - 10 AS window_start", "window_end", "word", "total", "withdrawn"]
    assert_same_rows(counts.selectExpr(*columns), root, streams.TAG_COUNTS_AFTER_DELETIONS_SQL)


def rows_by_file(log):
    return [pq.ParquetFile(os.path.join(at, f)).metadata.num_rows for at, _, fs in os.walk(log) for f in fs if f.endswith("parquet")]


def test_a_large_batch_is_logged_by_several_tasks(spark, monkeypatch):
    """Made-up mentions, all in one hour, every tenth post deleted; the batch runs twice."""
    monkeypatch.setattr(window_store, "TASK_ROWS", 100, raising=False)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    posts = spark.range(1000)
    mentions = posts.selectExpr("id AS post_id", "id % 7 * 10 AS window_end", "'#VRN' AS word", "2L AS added")
    window_store.open_store(spark, f"{out}/store", S.CORRECTED_SCHEMA, "hour")
    for _ in range(2):
        window_store.keep_counts_after_deletions(
            mentions, posts.where("id % 10 = 0").toDF("post_id"), 0, f"{out}/log", f"{out}/store"
        )
    logged = rows_by_file(f"{out}/log/mentions")
    assert sum(logged) == 2000 and max(logged) <= 200
    found = {(r.window_end, r.total, r.withdrawn) for r in spark.read.parquet(f"{out}/store").collect()}
    gone = {w: sum(2 for i in range(0, 1000, 10) if i % 7 == w) for w in range(7)}
    assert found == {(w * 10, len(range(w, 1000, 7)) * 2 - gone[w], gone[w]) for w in range(7)}


def test_counts_of_a_long_span_are_logged_by_several_tasks(spark, monkeypatch):
    """Made-up counts of 1000 windows, logged in one batch."""
    monkeypatch.setattr(window_store, "TASK_ROWS", 100, raising=False)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = spark.range(1000).selectExpr("id % 300 * 10 AS window_end", "concat('#', id) AS word", "1L AS total")
    published = []
    window_store.keep_counts(counts, 0, f"{out}/log", lambda full: published.append(full.count()))
    logged = rows_by_file(f"{out}/log")
    assert published == [1000] and sum(logged) == 1000 and max(logged) <= 200
