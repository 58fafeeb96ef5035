"""The documents that match each of a set of queries best, by their words.

Each document shrinks to what can score: how often it holds each term of the
queries, and a figure for its length. Many documents share both, copies above
all. Such classes are found by a hash, told apart by their full contents,
scored once against all queries, and opened again by ascending document id.
Scores are whole numbers, so ties are true ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import number_in_group, stored
from tagpulse.llm.tokenizing import slices

TOP = 20
#: Queries sent to the executors at a time; more take further passes.
QUERIES = 1000
#: Terms times classes scored at a time.
CELLS = 4 << 20

_KEPT = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: What each byte of a text becomes: ASCII signs a blank, A-Z lower case, the rest stays.
_FOLDED = bytes(c if c >= 128 or c in _KEPT else 32 for c in range(256)).lower()

BAG_SCHEMA = "doc_id long, n_terms long, bag binary"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII; only A-Z lower-cased."""
    return (text or "").encode().translate(_FOLDED).split()


def _bags(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Every document's number of terms and, coded in ``bag``, how often it holds those of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = [terms(text) for text in part["text"].to_pylist()]
                sizes = np.fromiter(map(len, words), "i8", len(words))
                found = pc.index_in(pa.array([w for ws in words for w in ws], pa.binary()), vocabulary)
                known = found.is_valid().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(words)), sizes)[known]
                cells, times = np.unique(row * len(vocabulary) + found.drop_null().to_numpy(), return_counts=True)
                pairs = np.stack([cells % len(vocabulary), times], axis=1).astype("<u4")
                ends = np.searchsorted(cells, np.arange(len(words) + 1) * len(vocabulary))
                bags = [pairs[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(sizes), pa.array(bags, pa.binary())], ["doc_id", "n_terms", "bag"]
                )

    return docs.select("doc_id", "text").mapInArrow(count, BAG_SCHEMA)


def _holders(bags: DataFrame, size: int) -> np.ndarray:
    """The number of documents that hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, "i8")
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch["bag"].to_pylist()), "<u4").reshape(-1, 2)
            held += np.bincount(pairs[:, 0], minlength=size)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "n"])

    held = np.zeros(size, "i8")
    for row in bags.select("bag").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        held[row[0]] = row[1]
    return held


def _classes(bags: DataFrame, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Documents that score alike as one row: ``length``, ``bag`` and the ids of ``members``.

    Members beyond the first ``top`` by id can never be among a query's best.
    """
    share = F.lit(25 * n_docs).cast("decimal(20,0)") * F.col("n_terms")
    length = 75 + F.call_function("div", share, F.lit(n_terms).cast("decimal(20,0)"))
    keyed = bags.where("doc_id IS NOT NULL AND length(bag) > 0").select("doc_id", length.alias("length"), "bag")
    # Rows of one hash are told apart by what was hashed.
    key = ["hash", "length", "bag"]
    place = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id"))
    first = keyed.withColumn("hash", F.xxhash64("length", "bag")).withColumn("_place", place).where(F.col("_place") <= top)
    return first.groupBy(*key).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each query by falling score, then rising document id."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < top
    return query[kept], doc[kept], score[kept]


def _score(classes: DataFrame, queries: list[np.ndarray], weights: np.ndarray, top: int) -> DataFrame:
    """The best documents of each query within each task: rows ``query``, ``doc_id``, ``score``.

    ``queries`` lists the places of each query's terms in the vocabulary.
    """
    at_once = max(1, CELLS // len(weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, "i8"),) * 3
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                bags = part["bag"].to_pylist()
                sizes = [len(bag) // 8 for bag in bags]
                term, times = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype("i8").T
                length = np.repeat(part["length"].to_numpy(), sizes)
                worth = np.zeros((len(weights), len(bags)), "i8")
                worth[term, np.repeat(np.arange(len(bags)), sizes)] = weights[term] * (
                    1_000_000_000 * times // (1000 * times + 12 * length)
                )
                scores = np.stack([worth[query].sum(axis=0) for query in queries])
                # A class below the best `top` classes has no member among the best documents.
                last = max(0, len(bags) - top)
                least = np.maximum(np.partition(scores, last, axis=1)[:, last], 1)
                query, which = np.nonzero(scores >= least[:, None])
                n_members = part["members"].value_lengths().to_numpy().astype("i8")
                starts, n = (np.cumsum(n_members) - n_members)[which], n_members[which]
                member = np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)
                docs = part["members"].flatten().to_numpy()[member]
                new = np.repeat(query, n), docs, np.repeat(scores[query, which], n)
                best = _best(*map(np.concatenate, zip(best, new, strict=True)), top)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query", "doc_id", "score"])

    return classes.select("length", "bag", "members").mapInArrow(score, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, queries: int = QUERIES) -> DataFrame:
    """The ``top`` documents for each row of ``items`` with the highest score above 0.

    Takes ``docs`` (``doc_id``, ``text``) and ``items`` (``item_id``, ``text``);
    returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. Of equal
    scores the smaller id comes first. A null text has no terms; an item
    without any has no rows. Rows of ``docs`` that share an id rank each for
    itself; those without an id count in the statistics and are not
    returned. Items that share an id are searched for one by one.

    A term weighs more the fewer documents hold it, and each further
    occurrence in a document adds less, sooner so in short documents.
    """
    numbered = number_in_group(items.select("item_id", "text", F.lit(0).alias("all")), ["all"], ["item_id", "text"], "query")
    numbered = stored(numbered.select("query", "item_id", "text"), "queries")
    found = [
        _search(docs, numbered.where(F.col("query").between(start, start + queries - 1)), top)
        for start in range(0, max(1, numbered.count()), queries)
    ]
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    rows = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
    return rows.join(numbered, "query").select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """The best documents of each task for ``items``, which are numbered in ``query`` without gaps."""
    rows = sorted(items.select("query", "text").collect())
    words = [terms(row["text"]) for row in rows]
    vocabulary = {term: place for place, term in enumerate(sorted({term for query in words for term in query}))}
    if not vocabulary:
        return docs.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    bags = stored(_bags(docs, pa.array(list(vocabulary), pa.binary())), "bags")
    n_docs, n_terms = bags.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    held = _holders(bags, len(vocabulary)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held])
    queries = [np.array([vocabulary[term] for term in query], "i8") for query in words]
    found = _score(_classes(bags, n_docs, n_terms or 1, top), queries, weights, top)
    return found.withColumn("query", F.col("query") + rows[0]["query"])
