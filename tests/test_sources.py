"""File round trips: landed JSON lines, the line hand-off and the history store."""

import os
import tempfile

from pyspark.sql import functions as F

from tagpulse.operators import posts as P
from tagpulse.plans.common import tag_history
from tagpulse.sources import connectors


def test_landed_json_lines_are_read_with_file_metadata(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Lines made up for the test: two posts, a cut-short line and a feed notice.
    lines = ['{"id":1,"ts_us":5,"text":"go #VRN"}', '{"text":', '{"limit":{"track":3}}', '{"id":2,"text":"#QLX wins"}']
    with open(os.path.join(folder, "part-0.jsonl"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    feed = connectors.read_feed(spark, folder, fmt="text")
    rows = P.classify_feed(feed).select("reason", "text", "landed_at", "source_file").collect()
    assert sorted((r.reason or "", r.text or "") for r in rows) == sorted(
        [("", "go #VRN"), ("not_json", ""), ("no_text", ""), ("", "#QLX wins")]
    )
    assert all(r.landed_at is not None and r.source_file.endswith("part-0.jsonl") for r in rows)


def test_history_store_round_trip(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = tag_history(spark, sf001).where(F.col("time").isNotNull()).select("name", "count", "time")
    connectors.write_history(records, path=f"{folder}/history")
    back = connectors.read_history(spark, f"{folder}/history").drop("dt")
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0
    days = {p for p in os.listdir(f"{folder}/history") if p.startswith("dt=")}
    assert len(days) == records.select(F.to_date(F.timestamp_seconds("time"))).distinct().count()


def test_ingest_stream_over_landed_json_lines(spark):
    from tagpulse.sources.watchlist import Watchlist
    from tagpulse.streaming import jobs

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Lines made up for the test, landed as two files: posts, a bad line and a notice.
    files = [
        ['{"id":1,"ts_us":5,"text":"go #VRN"}', '{"text":'],
        ['{"id":2,"ts_us":6,"text":"nothing here"}', '{"delete":{"status":{"id":1}}}', '{"id":3,"text":"#vrn again"}'],
    ]
    for i, lines in enumerate(files):
        path = os.path.join(folder, f"part-{i}.jsonl")
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = connectors.read_feed(spark, folder, streaming=True, fmt="text")
    wl = Watchlist.from_tags(["#VRN"])
    for query in jobs.ingest_feed_stream(stream, wl, out, f"{out}/ck"):
        query.awaitTermination()
    tracked = sorted((r.post_id, r.text) for r in jobs.tracked_posts(spark, out).collect())
    assert tracked == [(1, "go #VRN"), (3, "#vrn again")]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert reasons == ["no_text", "not_json"]
    sources = {r.source_file.rsplit("/", 1)[-1] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert sources == {"part-0.jsonl", "part-1.jsonl"}
