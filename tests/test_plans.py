"""Physical plans: filters reach the scan, date partitions are pruned, no Python runs per row."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import history as H
from tagpulse.plans import analytics, chain, feed, history, messages
from tagpulse.plans.common import tag_history, topic_log, watchlist
from tagpulse.operators import messages as M
from tagpulse.operators import posts as P
from tagpulse.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_subscribed_topics_are_pushed_to_the_scan(spark, sf001):
    plan = plan_of(M.subscribe(topic_log(spark, sf001), watchlist(spark, sf001)))
    assert "PushedFilters: [In(topic," in plan or "PushedFilters: [IsNotNull(topic), In(topic," in plan


def test_range_query_prunes_date_partitions(spark, sf001):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    H.compact_history(tag_history(spark, sf001)).write.partitionBy("dt").parquet(store)
    stored = spark.read.schema(history.COMPACT_SCHEMA).parquet(store)
    totals = H.range_totals(stored, history.RANGE_START, history.RANGE_END)
    plan = plan_of(totals)
    assert "PartitionFilters: [isnotnull(dt" in plan
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,1712923200), LessThanOrEqual(time,1712930400)" in plan
    direct = {r.name: r.total for r in H.range_totals(tag_history(spark, sf001), history.RANGE_START, history.RANGE_END).collect()}
    assert {r.name: r.total for r in totals.collect()} == direct
    huge = H.range_totals(stored, 0, 10**14).collect()
    assert {r.name for r in huge} == {r.name for r in H.sum_by_name(tag_history(spark, sf001).where("time IS NOT NULL")).collect()}


def test_feed_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(feed.windowed_tag_counts(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_purge_reads_the_feed_once_for_its_lines(spark, sf001):
    lines = read_table(spark, sf001, "feed_lines")
    plan = plan_of(P.purge_deleted(lines))
    # The lines themselves, and the notices among them.
    assert plan.count("Scan parquet") == 2 and plan.count("ReadSchema: struct<value:string>") == 1


def test_purge_splits_lines_without_an_id_over_tasks(spark):
    """Made-up lines: a fifth have no id, and tables are too large for a broadcast."""
    line = F.expr("""CASE WHEN id % 5 = 0 THEN concat('{"note":"', sha(string(id)), '"}')
        WHEN id % 100 = 1 THEN concat('{"delete":{"status":{"id":', id + 1, '}}}')
        ELSE concat('{"id":', id, ',"text":"', sha(string(id)), '"}') END""")
    lines = spark.range(0, 8000, 1, 8).select(line.alias("value"))
    skew = "spark.sql.adaptive.skewJoin.skewedPartition"
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", f"{skew}ThresholdInBytes": "1k", f"{skew}Factor": "1.5"}
    small["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "4k"
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        kept = P.purge_deleted(lines)
        assert len(kept.collect()) == 7920
        assert "SortMergeJoin(skew=true)" in plan_of(kept)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize(
    "job",
    [
        feed.windowed_tag_counts,
        feed.word_counts,
        feed.dedupe_posts,
        messages.dedupe_messages,
        history.running_tag_totals,
        analytics.top_hashtags_per_hour,
        analytics.tag_cooccurrence,
        chain.feed_to_totals,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_evaluation_in_plans(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
