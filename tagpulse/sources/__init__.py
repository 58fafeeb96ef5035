"""Table schemas, readers, the watchlist, the work folder and the file-backed sinks."""

from tagpulse.sources.tables import (
    FEED_LINES_SCHEMA,
    RELAY_LINES_SCHEMA,
    SCHEMAS,
    TAG_HISTORY_SCHEMA,
    TOPIC_LOG_SCHEMA,
    WATCHLIST_SCHEMA,
    read_feed_text,
    read_table,
    stream_table,
    table_path,
)
from tagpulse.sources.watchlist import MAX_WATCHLIST_ENTRIES, Watchlist, load_watchlist
from tagpulse.sources.workspace import checkpoint_root, new_run_dir

__all__ = [
    "FEED_LINES_SCHEMA",
    "MAX_WATCHLIST_ENTRIES",
    "RELAY_LINES_SCHEMA",
    "SCHEMAS",
    "TAG_HISTORY_SCHEMA",
    "TOPIC_LOG_SCHEMA",
    "WATCHLIST_SCHEMA",
    "Watchlist",
    "checkpoint_root",
    "load_watchlist",
    "new_run_dir",
    "read_feed_text",
    "read_table",
    "stream_table",
    "table_path",
]
