"""Corpus operators against brute force on small made-up rows, odd ones included."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagpulse.llm import (
    components,
    exact_dedup,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    resharding,
    surrogates,
    token_store,
    url_filter,
)
from tagpulse.llm.tokenizing import tokenizer_path

SCHEMA = "doc_id long, text string, source string, part int, id string, old_shard int"
WORD_FILE, BYTE_FILE = "word_bpe_49k.json", "byte_bpe_50k.json"


def made_up_text(rng, words):
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(3000)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared lines, blanks, nulls and a very long word."""
    rng = random.Random(3)
    texts = [made_up_text(rng, n) for n in (3, 60, 90, 200, 1500)]
    passage = "\n".join(made_up_text(rng, 30) for _ in range(3))
    texts += [texts[2].upper(), texts[3].replace("a", "a", 1) + " end", f"Top\n{passage}\nfoot", f"{passage}\n\nrest"]
    texts += [None, "", " \n\t", "x" * 5000, "two  blanks\r\n tab\tend ", "same line\nsame line\nsame line", texts[1], texts[1]]
    return [(i, text, f"s{i % 3 // 2}", 7, "other", i % 2) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


OPERATORS = {
    "quality": quality_rules.judge,
    "good": quality_rules.keep_good,
    "equal": exact_dedup.equal_texts,
    "unequal": exact_dedup.drop_equal_texts,
    "near": near_dedup.near_duplicates,
    "lines": line_dedup.drop_repeated_lines,
    "mix": mixing.mix_sources,
    "shards": lambda docs: resharding.reshard(docs, 3),
    "tokens": lambda docs: token_store.token_index(token_store.write_tokens(docs, tokenizer_path(WORD_FILE))),
    "pack": lambda docs: packing.pack(packing.pieces(docs, tokenizer_path(BYTE_FILE))),
    "surrogates": lambda docs: surrogates.replace_personal_data(docs, "key"),
    "urls": lambda docs: url_filter.judge_urls(docs.selectExpr("doc_id AS page_id", "text AS url", "source AS host")),
}
ALL_ROWS = {"quality", "equal", "near", "lines", "shards", "tokens", "surrogates", "urls"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_repeated_and_null_rows(spark, docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []
    odd = [(None, None, None, None, None, 0), (None, "a b", None, 1, "", 0), (5, "a b", "s", 1, "", 1), (5, "a b", "s", 1, "", 1)]
    found = OPERATORS[name](spark.createDataFrame(odd, SCHEMA)).collect()
    if name in ALL_ROWS:
        assert len(found) == len(odd)
    if name == "unequal":
        assert sorted(r.text or "" for r in found) == ["", "a b"]


def test_quality_figures(docs, rows):
    for r in quality_rules.judge(docs).collect():
        text = rows[r.doc_id][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        repeated = {k for i, w in enumerate(windows) if times[w] > 1 for k in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_equal_texts(docs, rows):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").encode().lower()].append(i)
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_dedup.equal_texts(docs, owners=3).collect()} == want


def test_golomb_codes_round_trip():
    for n, bits in ((1, 63), (500, 54), (3, 1)):
        values = np.sort(np.random.default_rng(n).integers(0, 1 << min(63, bits + 9), n, "u8"))
        assert (exact_dedup.golomb_decode(*exact_dedup.golomb_encode(values, bits), n, bits) == values).all()


def test_near_duplicates(docs):
    classes = collections.defaultdict(set)
    for r in near_dedup.near_duplicates(docs).collect():
        classes[r.class_id].add(r.doc_id)
    assert {1, 15, 16} in classes.values() and {2, 5} in classes.values() and {3, 6} in classes.values()
    assert {9, 10, 11} in classes.values() and {7, 8} in classes.values() and {4} in classes.values()


def test_original_links_copies_that_differ_from_each_other(spark):
    """Made-up copies, each with a stretch of its own replaced; most have smaller ids than the original."""
    rng = random.Random(8)
    words = made_up_text(rng, 600).split(" ")
    texts = []
    for _ in range(200):
        at = rng.randrange(570)
        texts.append(" ".join([*words[:at], *made_up_text(rng, 21).split(" "), *words[at + 21 :]]))
    texts.insert(150, " ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    idf = near_dedup.word_rarity(docs)
    own = [near_dedup.shingles(x, idf) for x in near_dedup.word_hashes(pa.array(texts))]
    similar = {i for i, x in enumerate(own) if near_dedup.similarity(own[150], x) >= near_dedup.SIMILARITY}
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert len(similar) > 150 and {classes[i] for i in similar} == {0}


@pytest.mark.parametrize("pages", [150, 300])
def test_pages_of_one_template_are_told_apart_without_fetching_pairs(spark, pages, monkeypatch):
    """Invented pages share a template of three quarters of their words, so no two are similar enough."""
    rng, fetched = random.Random(5), []
    template = made_up_text(rng, 340)
    texts = [f"{template} {made_up_text(rng, 30)}" for _ in range(pages)]
    texts += [f"{texts[7]} end", f"top {texts[7]}"]
    verified = near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", lambda pairs, *rest: fetched.append(pairs.count()) or verified(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = near_dedup.word_rarity(docs)
    own = [near_dedup.shingles(x, idf) for x in near_dedup.word_hashes(pa.array(texts))]
    assert 0.6 < near_dedup.similarity(own[0], own[1]) < 0.8
    classes = collections.Counter(r.class_id for r in near_dedup.near_duplicates(docs).collect())
    assert classes.pop(7) == 3 and set(classes.values()) == {1}
    assert sum(fetched) <= 3 * pages


def test_samples_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    codes, weights = np.sort(rng.integers(1, 1 << 63, 900, "u8")), rng.uniform(1, 9, 900).astype("f4")
    a, b = (codes[:800], weights[:800]), (codes[100:], weights[100:] * np.float32(1.1))
    same = (near_dedup.weighted_samples(*a) == near_dedup.weighted_samples(*b)).mean()
    assert abs(same - near_dedup.similarity(a, b)) < 0.2


@pytest.mark.parametrize("size", [40, 400, 4000])
def test_marks_estimate_weighted_similarity(size):
    rng = np.random.default_rng(size)
    codes = np.unique(rng.integers(0, 1 << 63, size, "u8"))
    weights = rng.uniform(1, 5, len(codes)).astype("f4")
    a, b = (codes[len(codes) // 9 :], weights[len(codes) // 9 :]), (codes[: -(len(codes) // 9)], weights[: -(len(codes) // 9)])
    packed = [np.frombuffer(near_dedup.shingle_marks(*x), "u1") for x in (a, b)]
    marks = [np.concatenate([x >> 4, x & 15]) for x in packed]
    assert abs(near_dedup.shared_marks(marks[0][None], marks[1])[0] - near_dedup.similarity(a, b)) < 0.1


def test_components(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 90), (7, 7)], "a long, b long")
    found = {r.id: r.root for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 90, 90: 90}


def repeated_runs(texts):
    """The lines of every run of 50 words or more that was there before, whatever its length."""
    seen, gone = set(), set()
    for i, text in enumerate(texts):
        lines = [(k, line, len(line.split())) for k, line in enumerate((text or "").split("\n")) if line.split()]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(x[2] for x in lines[a:b]) >= 50:
                    run = tuple(x[1] for x in lines[a:b])
                    gone |= {(i, x[0]) for x in lines[a:b]} if run in seen else set()
                    seen.add(run)
    return gone


def test_repeated_lines(spark, docs, rows):
    gone = repeated_runs([text for _, text, *_ in rows])
    assert gone and {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == gone
    rng = random.Random(4)
    lines = [made_up_text(rng, n) for n in (60, 20, 20, 5, 45, 1, 30, 8)]
    texts = ["\n".join(lines[:3]), "\n".join(lines[:3])]
    for _ in range(40):
        at = rng.randrange(6)
        texts.append("\n".join([*lines[at : at + rng.randrange(1, 6)], made_up_text(rng, 9), *lines[rng.randrange(6) :]]))
    gone = repeated_runs(texts)
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {(1, 0), (1, 1), (1, 2)} <= gone and {tuple(r) for r in found.collect()} == gone


def test_white_space_does_not_count_as_words(spark):
    tabs = "\t".join(["cell"] * 55)
    docs = spark.createDataFrame([(i, f"{' ' * 60}Title\n\t\n{tabs}\nend {i}") for i in range(2)], "doc_id long, text string")
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == {(1, 0), (1, 2)}
    titles = docs.selectExpr("doc_id", "substring_index(text, '\n', 1) AS text")
    assert line_dedup.repeated_lines(titles).isEmpty()


@pytest.mark.parametrize("file", [WORD_FILE, BYTE_FILE])
def test_token_files(docs, rows, file):
    plain = Tokenizer.from_file(tokenizer_path(file))
    ids = [np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for _, text, *_ in rows]
    starts = np.cumsum([0, *map(len, ids)])
    want = [(i, starts[i], len(x), zlib.crc32(x)) for i, x in enumerate(ids)]
    tokens = token_store.write_tokens(docs, tokenizer_path(file))
    assert sorted(tuple(r) for r in token_store.token_index(tokens).collect()) == want


@pytest.mark.parametrize("file", [WORD_FILE, BYTE_FILE])
def test_special_tokens_in_texts(spark, file):
    """Made-up texts that hold the tokenizer's own end mark."""
    plain = Tokenizer.from_file(tokenizer_path(file))
    texts = ["one <|endoftext|> two", "one<|endoftext|>", "<|EndOfText|> x", "plain <|end"]
    ids = [np.array([*plain.encode(text, add_special_tokens=False).ids, 2], "<u4") for text in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = token_store.token_index(token_store.write_tokens(docs, tokenizer_path(file))).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.ids_crc32) for r in found] == [(len(x), zlib.crc32(x)) for x in ids]


def test_packing(docs):
    packed = packing.pack(packing.pieces(docs, tokenizer_path(BYTE_FILE))).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert ((ends - packed.length) == packed.offset).all() and ends.max() <= 1024
    for seed in range(20):
        rng = random.Random(seed)
        counts = collections.Counter(rng.randint(1, 100) for _ in range(3000))
        used, sequences = collections.Counter(), 0
        for n, lengths in packing.solve(counts, 100):
            assert sum(lengths) <= 100
            used.update({length: n * k for length, k in collections.Counter(lengths).items()})
            sequences += n
        least = max(-(-sum(k * n for k, n in counts.items()) // 100), sum(n for k, n in counts.items() if k > 50))
        assert used == counts and sequences <= 1.02 * least


def test_resharding_moves_fewest_bytes(docs):
    placed = resharding.reshard(docs, 3).toPandas()
    assert placed.groupby("shard").size().max() - placed.groupby("shard").size().min() <= 1
    assert all(sorted(group) == list(range(len(group))) for _, group in placed.groupby("shard").slot)
    for _, own in placed.groupby("old_shard"):
        stay, moved = own[own["shard"] == own.old_shard]["size"], own[own["shard"] != own.old_shard]["size"]
        assert moved.empty or moved.max() <= stay.min()


@pytest.mark.parametrize("shards", [2, 5])
def test_resharded_files_hold_every_text(spark, docs, tmp_path, shards):
    repeated = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 4").selectExpr("null", "text", "source", "part", "id", "old_shard"))
    repeated.withColumn("shard", F.lit("other")).repartition(3).write.parquet(f"{tmp_path}/table")
    old = resharding.file_shards(spark, f"{tmp_path}/table")
    placed = resharding.reshard(old, shards)
    texts = collections.Counter((r.doc_id, r.text) for r in repeated.collect())
    written = resharding.write_changed_shards(old, placed).collect()
    changed = {x for r in placed.collect() if r["shard"] != r.old_shard for x in (r["shard"], r.old_shard)}
    kept = [r for r in old.collect() if r.old_shard not in changed]
    assert written and collections.Counter((r.doc_id, r.text) for r in [*written, *kept]) == texts
    found = resharding.reshard_files(spark, f"{tmp_path}/table", shards)
    columns = ["doc_id", "size", "text_crc32", "shard"]
    count = lambda rows: collections.Counter(tuple(r) for r in rows.select(columns).collect())
    assert count(found) == count(placed)
    for _, own in found.toPandas().groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))


def test_texts_that_stay_in_their_shard_are_not_shuffled(spark, docs, tmp_path):
    """They are written where they are read, so no file holds them beside texts that moved. Ids repeat or are null."""
    docs.union(docs).union(docs.withColumn("doc_id", F.lit(None))).repartition(3).write.parquet(f"{tmp_path}/table")
    old = resharding.file_shards(spark, f"{tmp_path}/table")
    written = resharding.write_changed_shards(old, resharding.reshard(old, 2)).select("*", F.col("_metadata.file_path").alias("file"))
    files = collections.defaultdict(list)
    for r in written.orderBy("file", "_metadata.row_index").collect():
        files[r.file].append(r)
    assert {r["shard"] == r.old_shard for rows in files.values() for r in rows} == {True, False}
    for rows in files.values():
        assert len({r["shard"] == r.old_shard for r in rows}) == 1
        ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
        assert ids == sorted(ids)


def test_mixing_repeats_small_sources(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "big" if i < 800 else "small") for i in range(1000)], "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, block_words=500).groupBy("source").count().collect()
    counts = {r.source: r["count"] for r in found}
    assert counts["big"] == 800 and 390 <= counts["small"] <= 400
    order = [r.source for r in mixing.mix_sources(docs, block_words=500).orderBy("mix_order").collect()]
    for at in range(0, 1000, 200):
        # A third of the training order comes from the small source, in every stretch.
        assert 45 <= order[at : at + 200].count("small") <= 90
    sources = spark.createDataFrame([("a", 1000), ("b", 10)], "source string, words long")
    _, weighted = mixing.source_weights(sources, entropy=0.5)
    weights = [r.weight for r in weighted.collect()]
    assert abs(-sum(w * np.log(w) for w in weights) - 0.5) < 1e-3


def test_mixing_passes_any_column_through(spark):
    names = ["_total", "_source", "_block", "_n", "carried0", "mix_order"]
    docs = spark.range(30).selectExpr("id AS doc_id", "'a b' AS text", "'s' AS source", *(f"id + {i} AS {x}" for i, x in enumerate(names)))
    found = mixing.mix_sources(docs)
    assert found.columns == [*docs.columns[:-1], "mix_pass", "mix_order"]
    rows = found.collect()
    assert len(rows) == 30 and all(r[x] == r.doc_id + i for r in rows for i, x in enumerate(names[:-1]))


def test_url_verdicts(spark):
    """Invented hosts: those with digits are blocked, and the model learns it."""
    rng = random.Random(1)
    name = lambda letters: "".join(rng.choice(letters) for _ in range(9))
    good, bad = [name("abcdefg") for _ in range(300)], [name("1234567") for _ in range(300)]
    pages = [f"http://{x}.{end}/p?q" for x, end in zip(good, ["yes", "other"] * 150)]
    pages += [f"http://{x}.{end}/p#q" for x, end in zip(bad, ["no", "other"] * 150)]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    found = url_filter.judge_urls(table, {"yes/": "allow", "no/": "block"}).toPandas()
    free = found[found.rule.isna()]
    assert ((free.verdict == "allow") == (free.page_id < 300)).mean() > 0.95
    assert set(found.path) == {"/p"}


def test_surrogates(spark):
    """The values are made up."""
    mail, other, card = "ann.lee@mail.example.org", "bob.lee@mail.example.org", "4000 1234 5678 9010"
    texts = [f"Write to {mail}, or {other}.", f"{mail} paid with {card} from 10.20.30.40", "nothing here 12 34", "Mrs. Ada Moss left"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert not any(x in "".join(new) for x in (mail, other, card, "10.20.30.40", "Ada", "Moss"))
    first, second = re.findall(r"[\w.]+@[\w.]+\w", new[0])
    assert first != second and new[1].startswith(first) and new[2] == texts[2]
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]+a left", new[3])
    assert re.search(r"4\d{3} \d{4} \d{4} \d{4} from \d+\.\d+\.\d+\.\d+$", new[1])
