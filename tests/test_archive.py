"""Archiving against DuckDB, leaving out the stamping second of messages without a key."""

import os
from collections import Counter

import pytest

from oracle import duckdb_rows
from tagpulse.plans import messages
from tagpulse.plans.messages import DECODED_CTE

ARCHIVE_SQL = "WITH " + DECODED_CTE.strip() + """
SELECT {name} AS name, count, key_time, partition, "offset"
FROM numbers WHERE count IS NOT NULL AND {topics}"""


@pytest.mark.parametrize("fold_case", [False, True])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_matches_decoded_log(spark, scale, fold_case):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if fold_case:
        sql = ARCHIVE_SQL.format(name="upper(topic)", topics="upper(topic) IN (SELECT topic FROM watchlist)")
        job = messages.archive_counts_folded
    else:
        sql = ARCHIVE_SQL.format(name="topic", topics="topic IN (SELECT topic FROM watchlist)")
        job = messages.archive_counts
    rows = duckdb_rows(root, sql)[1]
    got = job(spark, root).collect()
    # Two spellings of a tag may share a partition and an offset, so compare multisets.
    expected = Counter((n, c, p, o, k) for n, c, k, p, o in rows if k is not None)
    keyed = Counter((r.name, r["count"], r.partition, r.offset, r.time) for r in got if (r.name, r["count"], r.partition, r.offset, r.time) in expected)
    assert keyed == expected
    unkeyed = Counter((n, c, p, o) for n, c, k, p, o in rows if k is None)
    stamped = [r for r in got if (r.name, r["count"], r.partition, r.offset, r.time) not in expected]
    assert Counter((r.name, r["count"], r.partition, r.offset) for r in stamped) == unkeyed
    assert len({r.time for r in stamped}) <= 1
    if fold_case:
        exact = {(r.name, r.partition, r.offset) for r in messages.archive_counts(spark, root).collect()}
        assert exact <= {(r.name, r.partition, r.offset) for r in got}
