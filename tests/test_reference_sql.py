"""Every job with a reference SQL gives the same rows as DuckDB over the same tables.

Run on the smallest scale and on the odd tables (nulls, repeated rows and
keys, malformed lines).
"""

import os

import pytest

from oracle import assert_same_rows
from tagpulse.plans import analytics, chain, feed, history, messages, streams

JOBS = [
    (feed, "accepted_posts"),
    (feed, "rejected_posts"),
    (feed, "dedupe_posts"),
    (feed, "ingest_feed"),
    (feed, "purge_deleted_posts"),
    (feed, "token_view"),
    (feed, "word_counts"),
    (feed, "hashtag_tokens"),
    (feed, "watched_tokens"),
    (feed, "post_time_windows"),
    (feed, "late_posts"),
    (feed, "arrival_lag_by_hour"),
    (feed, "windowed_tag_counts"),
    (feed, "windowed_tag_counts_folded"),
    (feed, "watched_tag_totals"),
    (feed, "window_counts_ordered"),
    (feed, "window_preview"),
    (feed, "distinct_posts_per_tag"),
    (feed, "tag_share_per_window"),
    (messages, "encode_messages"),
    (messages, "subscribe_topics"),
    (messages, "decode_messages"),
    (messages, "rejected_messages"),
    (messages, "dedupe_messages"),
    (messages, "upsert_window_counts"),
    (messages, "unsubscribed_topic_counts"),
    (messages, "message_publish_lag"),
    (messages, "offset_gaps"),
    (messages, "reconcile_log_and_history"),
    (messages, "stage_totals_by_hour"),
    (history, "history_in_range"),
    (history, "range_totals"),
    (history, "range_totals_many"),
    (history, "totals_map"),
    (history, "sum_by_name"),
    (history, "hourly_tag_totals"),
    (history, "daily_tag_totals"),
    (history, "running_tag_totals"),
    (history, "dense_tag_series"),
    (history, "backfill_history"),
    (history, "compact_history"),
    (history, "history_replay_duplicates"),
    (history, "history_bad_records"),
    (chain, "feed_to_totals"),
    (chain, "feed_to_totals_folded"),
    (analytics, "author_tag_counts"),
    (analytics, "top_authors_per_tag"),
    (analytics, "lang_tag_counts"),
    (analytics, "arrival_vs_event_window_shift"),
    (analytics, "case_variant_loss"),
    (analytics, "all_hashtag_counts"),
    (analytics, "top_hashtags_per_hour"),
    (analytics, "trending_hashtags"),
    (analytics, "tag_totals_without_bots"),
    (analytics, "track_list_matches"),
    (analytics, "hashtag_first_seen"),
    (analytics, "tag_cooccurrence"),
    (analytics, "tag_audience_overlap"),
    (analytics, "tag_author_retention"),
    (analytics, "watchlist_suggestions"),
    (analytics, "tag_hourly_trend"),
    (streams, "tag_counts_after_deletions"),
    (streams, "live_tag_counts"),
    (streams, "live_counts_to_history"),
    (streams, "live_tag_counts_folded"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, module, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(module, name)(spark, root)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same_rows(df, root, sql)


def test_ingest_stream_matches_batch_sql(spark, odd):
    assert_same_rows(streams.ingest_feed_stream(spark, odd), odd, feed.INGEST_FEED_SQL)
