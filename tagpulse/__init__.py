"""Hashtag analytics on post feeds, message logs and stored window counts.

The package turns a landed post feed into watched-hashtag counts per
10-second window, publishes them as count messages, archives those into a
time-series history and answers range, rollup and trend questions over it.
Every step is a DataFrame transform built from Spark built-ins, so the same
code runs as a batch job or inside Structured Streaming.

Layout:

- ``functions``: column expressions (JSON fields, tokens, epoch arithmetic,
  integer payload codec).
- ``sources``: table schemas, readers, the watchlist and the file-backed sinks.
- ``operators``: DataFrame-to-DataFrame transforms grouped by subject.
- ``plans``: named jobs that read the tables under a folder and return a
  DataFrame; the end-to-end chain lives here too.
- ``streaming``: the continuous versions of the jobs, with checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
