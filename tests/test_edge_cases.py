"""Small hand-built rows for the rules that decide what counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.codec import decode_integer, integer_reject_reason
from tagpulse.functions.epoch import floor_div, utc_date, window_start_seconds
from tagpulse.operators import history as H
from tagpulse.operators import messages as M
from tagpulse.operators import posts as P
from tagpulse.operators import tokens as T
from tagpulse.operators import windows as W
from tagpulse.plans import feed
from tagpulse.sources.watchlist import Watchlist

WL = Watchlist.from_tags(["#VRN", "#QLX", "#TPZ", "#KIV"])
LANDED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def feed_of(spark, values):
    return spark.createDataFrame([(v, LANDED, "f") for v in values], "value string, landed_at timestamp, source_file string")


def post_of(spark, texts, ts_us=1_704_067_200_000_000):
    rows = [(i, ts_us, 7, "en", t, LANDED) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "post_id bigint, ts_us bigint, user_id bigint, lang string, text string, landed_at timestamp")


def test_feed_line_reasons(spark):
    cases = {
        '{"text":"a"}': None,
        '{"text":""}': None,
        '{"text":': "not_json",
        "{'text':'a'}": "not_json",
        "": "not_json",
        '{"notice":"no text"}': "no_text",
        '{"Text":"a"}': "no_text",
        '[{"text":"a"}]': "no_text",
        '{"text":null}': "not_string",
        '{"text":5}': "not_string",
        '{"text":["x #VRN y"]}': "not_string",
        '{"text":true}': "not_string",
        '{"text":{"a":1}}': "not_string",
    }
    got = dict(P.classify_feed(feed_of(spark, list(cases))).select("value", "reason").collect())
    assert got == cases
    accepted = P.accepted_posts(feed_of(spark, list(cases))).count()
    rejected = P.rejected_posts(feed_of(spark, list(cases))).count()
    assert accepted + rejected == len(cases)


def test_post_fields_need_the_right_json_type(spark):
    lines = [
        '{"id":5,"ts_us":1704067201000000,"user":{"id":9},"lang":"es","text":"caf\\u00e9 \\ud83c\\udfcf"}',
        '{"id":"5","ts_us":1.5,"user":{"id":"9"},"lang":3,"text":"x"}',
        '{"id":18446744073709551616,"text":"x"}',
    ]
    rows = P.accepted_posts(feed_of(spark, lines)).orderBy("text").collect()
    by_text = {r.text: r for r in rows}
    first = by_text["café \U0001f3cf"]
    assert (first.post_id, first.ts_us, first.user_id, first.lang) == (5, 1704067201000000, 9, "es")
    others = [r for r in rows if r.text == "x"]
    assert all(r.post_id is None and r.ts_us is None and r.user_id is None and r.lang is None for r in others)


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_purge_drops_every_copy_of_deleted_posts(spark, tmp_path, threshold):
    """Made-up lines: notices before and after their posts, one with an escaped key, repeats, bad lines and a null."""
    notices = ['{"delete":{"status":{"id":1}}}', r'{"\u0064elet\u0065":{"status":{"id":2}}}', '{"delete":{"status":{"id":"3"}}}']
    gone = ['{"id":1,"text":"a"}', '{"id":1,"text":"a"}', '{"id":2}', '{"id":4,"delete":{"status":{"id":4}}}']
    stay = [None, None, "", "delete", "[1]", '{"id":3,"text":"delete"}', '{"id":3,"text":"delete"}', '{"id":"1","text":"a"}', '{"id":null}']
    feed_of(spark, notices[:1] + gone + stay + notices).write.parquet(f"{tmp_path}/feed_lines.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        left = [r.value for r in feed.purge_deleted_posts(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(left, key=str) == sorted(notices[:1] + stay + notices, key=str)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("go #VRN today", ["#VRN"]),
        ("#KIV #KIV", ["#KIV", "#KIV"]),
        ("#VRN #vrn #Vrn", ["#VRN", "#vrn", "#Vrn"]),
        ("#VRN! (#QLX) #VRN#KIV #KIVfans", []),
        ("tab\t#TPZ", []),
        ("a\n#TPZ\r\nb", ["#TPZ"]),
        ("  #QLX  # #other VRN", ["#QLX"]),
        ("#kıv", ["#kıv"]),
        (" #QLX", []),
        ("＃QLX", []),
        ("", []),
        (None, []),
    ],
)
def test_watched_tokens(spark, text, expected):
    rows = T.watched_tokens(post_of(spark, [text]), WL).orderBy("position").collect()
    assert [r.word for r in rows] == expected
    assert all(r.folded in WL.upper_tags for r in rows)


def test_token_positions_skip_empty_tokens(spark):
    rows = T.token_view(post_of(spark, ["  a  b\r\nc "])).orderBy("position").collect()
    assert [(r.position, r.word) for r in rows] == [(0, "a"), (1, "b"), (2, "c")]


def test_windows_are_half_open_and_epoch_aligned(spark):
    df = spark.createDataFrame([(9_999_999,), (10_000_000,), (-1,), (0,)], "ts_us bigint")
    got = [r[0] for r in df.select(window_start_seconds(F.col("ts_us"))).collect()]
    assert got == [0, 10, -10, 0]


def test_occurrences_not_posts_and_fold(spark):
    posts = post_of(spark, ["#KIV #KIV #kiv", "#VRN"])
    watched = T.watched_tokens(posts, WL)
    exact = {(r.word, r.total) for r in W.windowed_tag_counts(watched).collect()}
    folded = {(r.word, r.total) for r in W.windowed_tag_counts(watched, fold_case=True).collect()}
    assert exact == {("#KIV", 2), ("#kiv", 1), ("#VRN", 1)}
    assert folded == {("#KIV", 3), ("#VRN", 1)}


@pytest.mark.parametrize(
    "payload,count,reason",
    [
        (b"3", 3, None),
        (b" 7 ", 7, None),
        (b"-2", -2, None),
        (b"+4", 4, None),
        (b"3.0", None, "not_integer"),
        (b"abc", None, "not_integer"),
        (b"", None, "not_integer"),
        (b"1e3", None, "not_integer"),
        (b'"5"', None, "not_integer"),
        (b"99999999999999999999", None, "out_of_range"),
        (None, None, "null"),
    ],
)
def test_decode_integer(spark, payload, count, reason):
    df = spark.createDataFrame([(payload,)], "v binary")
    row = df.select(decode_integer(F.col("v")).alias("c"), integer_reject_reason(F.col("v")).alias("r")).first()
    assert (row.c, row.r) == (count, reason)


def test_encode_then_decode_round_trip(spark):
    counts = spark.createDataFrame([(0, 10, "#Vrn", 3), (5, 15, "#kıv", 12345678901)], "window_start bigint, window_end bigint, word string, total bigint")
    messages = M.encode_messages(counts)
    assert {bytes(r.value) for r in messages.collect()} == {b"3", b"12345678901"}
    back = messages.select("topic", decode_integer(F.col("key")).alias("end"), decode_integer(F.col("value")).alias("total"))
    assert {tuple(r) for r in back.collect()} == {("Vrn", 10, 3), ("kıv", 15, 12345678901)}


HISTORY = [("VRN", 3, 100), ("QLX", 1, 100), ("VRN", 2, 110), ("KIV", 4, 120), ("VRN", 5, 121)]


@pytest.mark.parametrize(
    "start,end,expected",
    [
        (100, 120, {"VRN": 5, "QLX": 1, "KIV": 4}),
        (110, 110, {"VRN": 2}),
        (101, 109, {}),
        (120, 100, {}),
        (0, 100_000_000_000_000, {"VRN": 10, "QLX": 1, "KIV": 4}),
    ],
)
def test_range_totals_bounds(spark, start, end, expected):
    history = spark.createDataFrame(HISTORY, "name string, count bigint, time bigint")
    got = {r.name: r.total for r in H.range_totals(history, start, end).collect()}
    assert got == expected
    mapped = H.totals_map(H.range_totals(history, start, end)).collect()
    assert len(mapped) == 1 and dict(mapped[0].totals) == expected


def test_range_totals_add_up(spark):
    history = spark.createDataFrame(HISTORY + [("VRN", None, 115), (None, 9, 115)], "name string, count bigint, time bigint")

    def totals(a, b):
        return {r.name: r.total for r in H.range_totals(history, a, b).collect()}

    left, right, whole = totals(100, 112), totals(113, 130), totals(100, 130)
    merged = {k: left.get(k, 0) + right.get(k, 0) for k in set(left) | set(right)}
    assert merged == whole


def test_dates_are_utc_regardless_of_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(86_399,), (86_400,), (-1,)], "t bigint")
        got = [r[0] for r in df.select(utc_date(F.col("t"))).collect()]
        assert got == [dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1969, 12, 31)]
        assert [r[0] for r in df.select(floor_div(F.col("t"), 86_400)).collect()] == [0, 1, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_watchlist_from_table_is_bounded(spark):
    from tagpulse.sources.watchlist import load_watchlist

    df = spark.createDataFrame([("#VRN", "VRN", "#VRN"), ("#ZEPHYRCON", "ZEPHYRCON", "#zephyrcon")], "tag string, topic string, track_term string")
    wl = load_watchlist(df)
    assert wl.upper_tags == ["#VRN", "#ZEPHYRCON"] and wl.topic_list == ["VRN", "ZEPHYRCON"]
    assert wl.upper_track_terms == ["#VRN", "#ZEPHYRCON"]


def test_dedupe_posts_keeps_earliest_then_smallest_line(spark):
    early = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [
        ('{"id":1,"ts_us":5,"text":"b"}', late, "f1"),
        ('{"id":1,"ts_us":6,"text":"z"}', early, "f2"),
        ('{"id":1,"ts_us":7,"text":"a"}', early, "f3"),
        ('{"id":1,"ts_us":7,"text":"a"}', early, "f3"),
        ('{"text":"no id"}', early, "f4"),
    ]
    feed = spark.createDataFrame(rows, "value string, landed_at timestamp, source_file string")
    got = P.dedupe_posts(feed).collect()
    assert len(got) == 1
    assert (got[0].post_id, got[0].ts_us, got[0].text, got[0].deliveries) == (1, 6, "z", 4)


def test_dedupe_messages_keeps_lowest_offset_per_key(spark):
    rows = [
        ("VRN", 0, 5, b"100", b"3"),
        ("VRN", 0, 9, b"100", b"4"),
        ("VRN", 1, 2, b"100", b"7"),
        ("VRN", 0, 11, None, b"1"),
        ("VRN", 0, 12, None, b"1"),
        ("VRN", 0, 5, b"100", b"3"),
    ]
    log = spark.createDataFrame(
        [r + (LANDED,) for r in rows], "topic string, partition int, offset bigint, key binary, value binary, published_at timestamp"
    )
    got = {(r.partition, r.offset, r["count"], r.copies) for r in M.dedupe_messages(M.decode_messages(log)).collect()}
    assert got == {(0, 5, 3, 2), (1, 2, 7, 1), (0, 11, 1, 1), (0, 12, 1, 1)}


def test_offset_gaps_across_buckets(spark):
    offsets = [3, 4, 7, 8, 20, 21, 22, 40]
    log = spark.createDataFrame(
        [("T", 0, o, None, None, LANDED) for o in offsets],
        "topic string, partition int, offset bigint, key binary, value binary, published_at timestamp",
    )
    for bucket in (1, 3, 10, 1_000_000):
        got = sorted((r.gap_start, r.gap_end, r.missing) for r in M.offset_gaps(log, bucket_size=bucket).collect())
        assert got == [(5, 6, 2), (9, 19, 11), (23, 39, 17)], bucket
