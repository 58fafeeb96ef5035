"""Properties over generated inputs, checked against plain Python."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagpulse.functions.codec import decode_integer, encode_integer
from tagpulse.operators import history as H
from tagpulse.operators import posts as P
from tagpulse.operators import tokens as T
from tagpulse.operators import windows as W
from tagpulse.sources.watchlist import Watchlist

WL = Watchlist.from_tags(["#VRN", "#KIV", "#QLX"])
LANDED = dt.datetime(2024, 4, 12, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

# Pieces of made-up post text: watched tags in odd spellings, punctuation, other
# white space that must not split, and the separators that must.
PIECES = st.sampled_from(
    ["#VRN", "#vrn", "#Vrn", "#kıv", "#QLX!", "(#QLX)", "#VRN#QLX", "#VRNfans", "＃VRN", "#", "word", "ünï", "🏏",
     " ", "  ", "\t", " ", "\n", "\r\n", "\r", "@x", "#other"]
)
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=8)


def python_watched(text):
    words = [w for w in re.split("[ \r\n]", text) if w]
    return [w for w in words if w.startswith("#") and w.upper() in WL.upper_tags]


def posts_of(spark, texts, seconds):
    rows = [(i, (1_712_880_000 + s) * 1_000_000, None, None, t, LANDED) for i, (t, s) in enumerate(zip(texts, seconds))]
    return spark.createDataFrame(rows, "post_id bigint, ts_us bigint, user_id bigint, lang string, text string, landed_at timestamp")


@SETTINGS
@given(texts=TEXTS, data=st.data())
def test_watched_tokens_and_window_sums(spark, texts, data):
    seconds = data.draw(st.lists(st.integers(0, 100), min_size=len(texts), max_size=len(texts)))
    posts = posts_of(spark, texts, seconds)
    watched = T.watched_tokens(posts, WL)
    got = sorted((r.post_id, r.word) for r in watched.collect())
    expected = sorted((i, w) for i, t in enumerate(texts) for w in python_watched(t))
    assert got == expected
    windowed = {(r.window_start, r.word): r.total for r in W.windowed_tag_counts(watched).collect()}
    totals = {r.word: r.total for r in W.watched_tag_totals(watched).collect()}
    summed = {}
    for (_, word), total in windowed.items():
        summed[word] = summed.get(word, 0) + total
    assert summed == totals
    folded = {r.word: r.total for r in W.windowed_tag_counts(watched, fold_case=True).groupBy("word").sum("total").withColumnRenamed("sum(total)", "total").collect()}
    assert sum(folded.values()) == sum(totals.values())
    tracked = P.track_filter(posts, WL)
    assert W.windowed_tag_counts(T.watched_tokens(tracked, WL)).exceptAll(W.windowed_tag_counts(watched)).count() == 0


@SETTINGS
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=20))
def test_encode_decode_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    back = [r[0] for r in df.select(decode_integer(encode_integer(F.col("v")))).collect()]
    assert back == values


@SETTINGS
@given(
    records=st.lists(
        st.tuples(st.sampled_from(["A", "B", None]), st.one_of(st.none(), st.integers(-5, 50)), st.one_of(st.none(), st.integers(0, 300))),
        max_size=30,
    ),
    a=st.integers(-10, 310),
    b=st.integers(-10, 310),
    c=st.integers(-10, 310),
)
def test_range_totals_are_additive(spark, records, a, b, c):
    a, b, c = sorted([a, b, c])
    history = spark.createDataFrame(records, "name string, count bigint, time bigint")

    def totals(lo, hi):
        return {r.name: r.total for r in H.range_totals(history, lo, hi).collect()}

    def python(lo, hi):
        out = {}
        for name, count, time in records:
            if name is not None and time is not None and lo <= time <= hi:
                out[name] = out.get(name, 0) + (count or 0)
        return out

    assert totals(a, c) == python(a, c)
    left, right = totals(a, b), totals(b + 1, c)
    merged = {k: left.get(k, 0) + right.get(k, 0) for k in set(left) | set(right)}
    assert merged == totals(a, c)
