"""Keyed merge into the date-partitioned history: replace, insert, never add up."""

import os
import tempfile

from tagpulse.sources.merge import merge_by_key

SCHEMA = "name STRING, time BIGINT, count BIGINT, dt DATE"


def table(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("name", "time", "count").collect())


def updates(spark, rows):
    return spark.createDataFrame(rows, "name string, time bigint, count bigint")


def test_merge_replaces_matches_and_inserts_the_rest(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    day1, day2 = 1_712_880_000, 1_712_966_400
    merge_by_key(updates(spark, [("A", day1 + 10, 3), ("B", day1 + 10, 4), ("A", day2 + 20, 5)]), path, ["name", "time"], SCHEMA)
    untouched = sorted(os.listdir(os.path.join(path, "dt=2024-04-13")))
    merge_by_key(updates(spark, [("A", day1 + 10, 7), ("C", day1 + 30, 1)]), path, ["name", "time"], SCHEMA)
    expected = [("A", day1 + 10, 7), ("A", day2 + 20, 5), ("B", day1 + 10, 4), ("C", day1 + 30, 1)]
    assert table(spark, path) == expected
    # Running the same merge again changes nothing.
    merge_by_key(updates(spark, [("A", day1 + 10, 7), ("C", day1 + 30, 1)]), path, ["name", "time"], SCHEMA)
    assert table(spark, path) == expected
    # A day the updates do not touch keeps its files.
    assert sorted(os.listdir(os.path.join(path, "dt=2024-04-13"))) == untouched
