"""Comparing a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["feed_lines", "relay_lines", "topic_log", "tag_history", "watchlist"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _split(row):
    """Exact part (everything but floats) and the floats of a normalised row."""
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _order(floats):
    return tuple(float("-inf") if x is None else x for x in floats)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, root: str, sql: str, columns: list[str] | None = None) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows; return the row count.

    Non-float columns must be equal; floats must agree to 1e-9 (relative or absolute).
    """
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(root, sql)
    columns = columns or s_cols
    assert list(columns) == list(s_cols), (columns, s_cols)
    idx = [d_cols.index(c) for c in columns]
    s_groups: dict = {}
    d_groups: dict = {}
    for r in s_rows:
        exact, floats = _split(tuple(_norm(v) for v in r))
        s_groups.setdefault(exact, []).append(floats)
    for r in d_rows:
        exact, floats = _split(tuple(_norm(r[i]) for i in idx))
        d_groups.setdefault(exact, []).append(floats)
    missing = [k for k in d_groups if k not in s_groups][:5]
    extra = [k for k in s_groups if k not in d_groups][:5]
    assert not missing and not extra, f"missing from spark: {missing}\nextra in spark: {extra}"
    for key, d_vals in d_groups.items():
        s_vals = s_groups[key]
        assert len(s_vals) == len(d_vals), (key, len(s_vals), len(d_vals))
        for a, b in zip(sorted(s_vals, key=_order), sorted(d_vals, key=_order)):
            assert all(_close(x, y) for x, y in zip(a, b)), (key, a, b)
    return len(s_rows)
