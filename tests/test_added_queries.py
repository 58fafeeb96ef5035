"""Queries beyond the original chain, checked against plain Python over the same rows."""

import calendar
import os
import re

import pytest

from oracle import duckdb_rows
from tagpulse.plans import analytics


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fused_tag_loss(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tags = {r[0].upper() for r in duckdb_rows(root, "SELECT tag FROM watchlist")[1]}
    counted, fused = {}, {}
    for (line,) in duckdb_rows(root, "SELECT line FROM relay_lines")[1]:
        for word in re.split("[ \r\n]", line):
            if not word:
                continue
            if word.startswith("#") and word.upper() in tags:
                counted[word.upper()] = counted.get(word.upper(), 0) + 1
            elif "#" in word:
                for piece in re.split("(?=#)", word):
                    if piece.startswith("#") and piece.upper() in tags:
                        fused[piece.upper()] = fused.get(piece.upper(), 0) + 1
    got = {r.tag: (r.counted, r.fused) for r in analytics.fused_tag_loss(spark, root).collect()}
    expected = {t: (counted.get(t, 0), fused.get(t, 0)) for t in set(counted) | set(fused)}
    assert got == expected


def test_tag_activity_sessions(spark, odd):
    rows = analytics._folded_counts(spark, odd).collect()
    by_tag = {}
    for r in rows:
        by_tag.setdefault(r.word, []).append((r.window_start, r.total))
    expected = set()
    for tag, series in by_tag.items():
        series.sort()
        start, last, mentions, windows = None, None, 0, 0
        for w, total in series:
            if last is not None and w - last > 300:
                expected.add((tag, start, last + 10, mentions, windows))
                start, mentions, windows = None, 0, 0
            start = w if start is None else start
            last, mentions, windows = w, mentions + total, windows + 1
        expected.add((tag, start, last + 10, mentions, windows))
    got = {
        (r.tag, r.session_start, r.session_end, r.mentions, r.active_windows)
        for r in analytics.tag_activity_sessions(spark, odd).collect()
    }
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_relay_posts_match_a_sequential_scan(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = sorted(set(duckdb_rows(root, "SELECT epoch_us(received_at), line FROM relay_lines")[1]))
    instants = {t for t, _ in rows}
    posts, current = {}, None
    for t, line in rows:
        if t - 1 not in instants:
            current = t
        posts.setdefault(current, []).append(line)
    expected = {(start, len(parts), "\n".join(parts)) for start, parts in posts.items()}
    got = {
        (calendar.timegm(r.received_at.timetuple()) * 1_000_000 + r.received_at.microsecond, r.lines, r.text)
        for r in analytics.relay_posts(spark, root).collect()
    }
    assert got == expected
