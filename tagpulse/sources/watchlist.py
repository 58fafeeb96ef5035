"""The watched tags, shared by every stage of a job.

A watchlist is configuration: a handful of tags an operator edits. It is read
once on the driver, behind a hard size bound, and becomes literal sets in the
plans, so the watched-token test is a hash-set lookup inside generated code
with no join at all.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

# A watchlist larger than this is refused by default: it is configuration, not data.
MAX_WATCHLIST_ENTRIES = 10_000


@dataclass(frozen=True)
class Watchlist:
    """Watched tags with their topics and the terms the feed is filtered on."""

    tags: tuple[str, ...]
    topics: tuple[str, ...]
    track_terms: tuple[str, ...]

    @property
    def upper_tags(self) -> list[str]:
        """Tags in upper case, the form tokens are compared in."""
        return sorted({t.upper() for t in self.tags})

    @property
    def topic_list(self) -> list[str]:
        """Subscribed topic names, matched exactly."""
        return sorted(set(self.topics))

    @property
    def upper_track_terms(self) -> list[str]:
        return sorted({t.upper() for t in self.track_terms})

    @classmethod
    def from_tags(cls, tags: Iterable[str]) -> Watchlist:
        """A watchlist whose topics are the tags without ``#`` and whose track terms are the tags."""
        tags = tuple(tags)
        return cls(tags=tags, topics=tuple(t[1:] for t in tags), track_terms=tags)


def load_watchlist(df: DataFrame, max_entries: int = MAX_WATCHLIST_ENTRIES) -> Watchlist:
    """Read a ``tag, topic, track_term`` table into a :class:`Watchlist`.

    Raises ``ValueError`` when the table holds more than
    ``max_entries`` rows, so nothing unbounded reaches the driver.
    """
    rows = df.select("tag", "topic", "track_term").limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise ValueError(f"watchlist has more than {max_entries} entries")
    rows = [r for r in rows if r["tag"] is not None]
    return Watchlist(
        tags=tuple(r["tag"] for r in rows),
        topics=tuple(r["topic"] for r in rows if r["topic"] is not None),
        track_terms=tuple(r["track_term"] for r in rows if r["track_term"] is not None),
    )
