"""The hash tree, lexical search and text scores against brute force on small made-up rows."""

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm import backoff_model, lexical_search, merkle

DOCS = "doc_id long, text string, lang string, root string, block long, n long"


def made_up_text(rng, words):
    return " ".join(rng.choice(["Na", "ba-", "é", "x1", "ti"]) + str(int(rng.paretovariate(0.7)) % 900) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies in many places, nulls, blanks, signs only, one long text; columns that share names with results."""
    rng = random.Random(6)
    texts = [made_up_text(rng, rng.randrange(1, 60)) for _ in range(90)] + [made_up_text(rng, 4000)]
    texts += [texts[3]] * 40 + [texts[5].upper(), texts[5], None, "", " \n", "?!", "\0"]
    langs = [None, "", "de", "é", "en", "en", "en", "Z"]
    return [(i, text, langs[i % 8] if i else "one", "old root", i, None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """The root over some digests and, for each of them, what stands before and after its ancestors."""
    paths, level = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for run in itertools.batched(level, fanout):
            for k, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(x[0] for x in run[:k]), "".join(x[0] for x in run[k + 1 :])))
            above.append((sha(*(x[0] for x in run)), [i for x in run for i in x[1]]))
        level = above
    return level[0][0], paths


@pytest.mark.parametrize("fanout,levels", [(2, 10), (2, 2), (3, 2)])
def test_manifest(docs, rows, fanout, levels):
    leaves = docs.select("doc_id", F.col("lang").alias("group"), merkle.digest(merkle.field(F.col("text"))).alias("leaf"), "root")
    digests = {r[0]: sha("-" if r[1] is None else f"{len(r[1].encode())}:{r[1]}") for r in rows}
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[2]].append(r[0])
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([digests[i] for i in groups[name]], fanout) for name in names}
    root, tops = tree([trees[name][0] for name in names], fanout)
    want = {
        i: (trees[name][0], root, path + top)
        for name, top in zip(names, tops, strict=True)
        for i, path in zip(groups[name], trees[name][1], strict=True)
    }
    found = merkle.manifest(leaves, fanout, levels).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert {r.doc_id: (r.subroot, r.root, [tuple(x) for x in r.path]) for r in found} == want
    assert len(found) == len(rows) and {r.folded for r in found} == {root}


def brute_search(rows, items, top):
    upper = {i: i + 32 for i in range(65, 91)}

    def terms(text):
        return re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", (text or "").translate(upper))

    held = {r[0]: collections.Counter(terms(r[1])) for r in rows}
    n_docs, n_terms = sum(map(bool, held.values())), sum(x.total() for x in held.values())
    for item, text in items:
        scores = collections.Counter()
        for term in terms(text):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in x for x in held.values()) + 1)))
            for doc, own in held.items():
                length = 75 + 25 * own.total() * n_docs // n_terms
                scores[doc] += weight * (10**9 * own[term] // (1000 * own[term] + 12 * length))
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:top]
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1))


def test_search(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 500)  # several parts within a task
    items = [(i, rows[i][1]) for i in (2, 3, 5, 40, 90)] + [(100, None), (101, "Na1 na1 NA1 É2"), (102, "nowhere"), (103, "...")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = set(brute_search(rows, items, 7))
    found = lexical_search.search(docs, table, top=7, queries=4).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def pair_model(texts):
    """Probability of a word after another, from all counts at once."""
    words, pairs = collections.Counter(), collections.Counter()
    for text in texts:
        words.update(text)
        pairs.update(zip(["\n", *text], text))

    def left(counts):
        often = collections.Counter(counts.values())
        return backoff_model.discounts([often[r] if r else 0 for r in range(7)])

    word_left, pair_left = left(words), left(pairs)

    def shares(total, freed):
        return (total, freed / total) if freed > 0 else (total + 1, 1 / (total + 1))

    base, unknown = shares(words.total(), sum(n * (1 - word_left[min(n, 6)]) for n in words.values()))

    def word(b):
        return words[b] * word_left[min(words[b], 6)] / base if words[b] else unknown

    def after(a, b):
        if not words[a]:
            return word(b)
        seen = {x: n for (first, x), n in pairs.items() if first == a}
        total, rest = shares(words[a], sum(n * (1 - pair_left[min(n, 6)]) for n in seen.values()))
        if b in seen:
            return seen[b] * pair_left[min(seen[b], 6)] / total
        return rest / (1 - sum(map(word, seen))) * word(b)

    return words, after


@pytest.mark.parametrize("block_tokens,owner_tokens", [(1 << 20, 1 << 22), (300, 50)])
def test_text_scores(docs, rows, block_tokens, owner_tokens):
    texts = {r[0]: [*(w.decode() for w in (r[1] or "").encode().lower().split()), "\n"] for r in rows}
    words, after = pair_model([text for i, text in texts.items() if i % 4])
    assert math.isclose(sum(after("\n", b) for b in [*words, "never seen"]), 1)
    found = backoff_model.score_texts(docs, F.col("doc_id") % 4 != 0, block_tokens, owner_tokens).collect()
    assert len(found) == len(rows)
    known = math.log10(words.total() + len(words) + 1)
    for r in found:
        text = texts[r.doc_id]
        assert (r.learned, r.n_tokens, r.n_known) == (r.doc_id % 4 != 0, len(text), sum(w in words for w in text))
        assert r.train_tokens == words.total()
        assert math.isclose(r.base_score, sum(math.log10(words[w] + 1) - known for w in text), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(after(a, b)) for a, b in zip(["\n", *text], text)), rel_tol=1e-9, abs_tol=1e-12)
    held_out = [r for r in found if not r.learned]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_discounts_free_what_single_sightings_make_up():
    often = [0, 900, 300, 150, 90, 60, 40]
    left = backoff_model.discounts(often)
    assert all(0 < x < 1 for x in left[1:6]) and left[6] == 1
    assert math.isclose(sum(r * n * (1 - left[r]) for r, n in enumerate(often)), often[1])
    assert (backoff_model.discounts([0, 5, 0, 0, 0, 0, 0]) == 1).all()


def test_packed_numbers_round_trip():
    values = np.array([0, 1, -1, 1 << 40, -(1 << 62)])
    assert (backoff_model.unpack(backoff_model.pack(values), 5) == values).all()
    assert len(backoff_model.unpack(backoff_model.pack(values[:0]), 0)) == 0


def test_empty_and_repeated_rows(spark, docs):
    items = docs.selectExpr("doc_id AS item_id", "text")
    odd = spark.createDataFrame([(None, None, None, None, None, 1), (None, "a b", None, "", 1, 1), (5, "a b", "s", "", 1, 1), (5, "a b", "s", "", 1, 1)], DOCS)
    for table, n in ((docs.limit(0), 0), (odd, 4)):
        leaves = table.select("doc_id", F.col("lang").alias("group"), merkle.digest(merkle.field(F.col("text"))).alias("leaf"))
        assert merkle.manifest(leaves).count() == n
        assert backoff_model.score_texts(table, F.lit(True)).count() == n
        assert {r.score for r in backoff_model.score_texts(table, F.lit(None).cast("boolean")).collect()} <= {0.0}
        assert lexical_search.search(table, items).count() == 0
        assert lexical_search.search(docs, table.selectExpr("doc_id AS item_id", "text")).count() == 0
    found = lexical_search.search(odd, spark.createDataFrame([(1, "a")], "item_id long, text string")).collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, 5), (2, 5)]
