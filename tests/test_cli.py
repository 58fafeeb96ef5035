"""The command line finds every job and runs one end to end."""

import subprocess
import sys
import tempfile

from tagpulse.plans.registry import jobs


def test_registry_has_every_job():
    names = set(jobs())
    assert {"windowed_tag_counts", "range_totals", "feed_to_totals", "live_tag_counts", "relay_posts"} <= names
    assert len(names) >= 70


def test_cli_runs_a_job(sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/counts"
    done = subprocess.run(
        [sys.executable, "-m", "tagpulse", "windowed_tag_counts", sf001, out],
        capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    import pyarrow.dataset as ds

    assert ds.dataset(out, format="parquet").count_rows() > 0
