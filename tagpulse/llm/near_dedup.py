"""Grouping documents that share most of their weighted word shingles.

A shingle is five words in a row; its weight is its count in the text times the
mean inverse document frequency of its words. Improved consistent weighted
sampling gives each text 64 samples that two texts share with a probability
equal to their weighted Jaccard similarity. Texts that agree on a band of four
samples meet in a bucket. A finer sketch of 256 marks tells which of them can be
similar, and those pairs are verified on whole texts. A first choice of pairs
links most texts; then every other pair that can be similar is verified, unless
its texts are linked by then.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.components import connected_components
from tagpulse.llm.tables import stored

SHINGLE_WORDS = 5
BANDS, ROWS = 16, 4
MARKS = 256
SIMILARITY = 0.8
#: From which estimate on pairs are verified. An estimate is off by 0.025 in the mean, so this leaves four times that.
POSSIBLE = 0.7
#: About how many rows and words two blocks of a bucket have that are compared in one go.
PART_ROWS, PART_WORDS = 1000, 2_000_000
#: Word frequencies are counted in this many hash buckets, which bounds the table sent to every task.
WORD_BUCKETS = 1 << 20
SLICE_BYTES = 1 << 20
#: Shingles sampled at once, so that their draws stay in the processor's cache.
CHUNK = 4096

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, "u8")
_BYTE[_SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, one 64-bit hash per word in lower case; null texts have none."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype("i8")
    for group in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1):
        if not len(group):
            continue
        own = pc.utf8_lower(pc.fill_null(texts.slice(int(group[0]), len(group)), ""))
        raw = np.frombuffer("\n".join(own.to_pylist()).encode(), "u1")
        ends = np.cumsum(pc.binary_length(own).to_numpy().astype("i8") + 1) - 1
        space = _SPACE[raw]
        starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(raw) else np.zeros(0, "i8")
        if len(starts):
            lengths = np.diff(starts, append=len(raw))
            powers = np.cumprod(np.full(int(lengths.max()), 0x100000001B3, "u8"), dtype="u8")
            place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
            hashes = mix(np.add.reduceat(_BYTE[raw[starts[0] :]] * powers[place], starts - starts[0]))
        else:
            hashes = np.zeros(0, "u8")
        yield from np.split(hashes, np.searchsorted(starts, ends)[:-1])


def shingles(words: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text, ascending, and their weights.

    A text of fewer than five words is one shingle; one without words has none.
    """
    if not len(words):
        return np.zeros(0, "u8"), np.zeros(0, "f4")
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    rarity = idf[(words >> np.uint64(44)).astype("i8")]
    codes, weights = np.zeros(n, "u8"), np.zeros(n, "f4")
    for k in range(width):
        codes = (codes ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(width)
        weights += rarity[k : k + n]
    distinct, first, times = np.unique(mix(codes), return_index=True, return_counts=True)
    return distinct, weights[first] / np.float32(width) * times.astype("f4")


@functools.cache
def _draws() -> tuple[np.ndarray, ...]:
    """Random values of the sampling scheme, looked up by 16 bits of a shingle's hash."""
    rng = np.random.default_rng(2)
    r = rng.gamma(2, 1, 1 << 16).astype("f4")
    log_c = np.log(rng.gamma(2, 1, 1 << 16)).astype("f4")
    factors = rng.integers(1, 1 << 32, (2, BANDS * ROWS, 1), "u4") | np.uint32(1)
    return r, log_c, factors


def weighted_samples(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 64-bit value per sample: the shingle drawn and its quantised weight."""
    r, log_c, factors = _draws()
    best, drawn = np.full(BANDS * ROWS, np.inf, "f4"), np.zeros(BANDS * ROWS, "u8")
    for at in range(0, len(codes), CHUNK):
        own, log_w = codes[at : at + CHUNK], np.log(weights[at : at + CHUNK])
        short = (own >> np.uint64(32)).astype("u4")
        products = [short * factor for factor in factors]
        first, second = ((product >> np.uint32(16)).astype(np.intp) for product in products)
        # Indexes have 16 bits, so nothing is clipped; the mode only spares a check of bounds.
        step, shift = r.take(first, mode="clip"), products[0].astype("u2") * np.float32(2**-16)
        level = np.floor(log_w / step + shift)
        value = log_c.take(second, mode="clip") - step * (level - shift + 1)
        least = value.argmin(axis=1)[:, None]
        smallest = np.take_along_axis(value, least, 1)[:, 0]
        sample = mix(own[least[:, 0]] + np.take_along_axis(level, least, 1)[:, 0].astype("i8").view("u8"))
        drawn = np.where(smallest < best, sample, drawn)
        best = np.minimum(smallest, best)
    return drawn


def shingle_marks(codes: np.ndarray, weights: np.ndarray) -> bytes:
    """A sketch of 256 marks of four bits, of which similar texts share as large a part as of their weight.

    Each shingle counts as one element per unit of weight. Elements fall into
    256 bins, and a bin's mark comes from its smallest element; 0 is an empty
    bin.
    """
    most = np.uint64((1 << 64) - 1)
    least = np.full(MARKS, most, "u8")
    for at in range(0, len(codes), 1 << 16):
        times = np.maximum(np.rint(weights[at : at + (1 << 16)]), 1).astype("i8")
        number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        elements = np.sort(mix(np.repeat(codes[at : at + (1 << 16)], times) + number.astype("u8")))
        bins = (elements >> np.uint64(56)).astype("u1")
        first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
        least[bins[first]] = np.minimum(least[bins[first]], elements[first])
    marks = np.where(least == most, 0, least % np.uint64(15) + np.uint64(1)).astype("u1")
    return (marks[: MARKS // 2] << 4 | marks[MARKS // 2 :]).tobytes()


def shared_marks(marks: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The part of marks that each row of ``marks`` has in common with ``own``, bins empty in both left aside."""
    equal = marks == own
    empty = np.count_nonzero(equal[:, own == 0], axis=1)
    return (np.count_nonzero(equal, axis=1) - empty) / (MARKS - empty)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two results of ``shingles``; 0 if either has none."""
    _, at, other = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at], b[1][other]).sum(dtype="f8")
    total = a[1].sum(dtype="f8") + b[1].sum(dtype="f8") - shared
    return float(shared / total) if total else 0.0


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word bucket, from every document."""
    blocks = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(WORD_BUCKETS, "u4"), 0
        for batch in batches:
            for words in word_hashes(batch["text"]):
                seen[np.unique((words >> np.uint64(44)).astype("i8"))] += 1
            n += batch.num_rows
        if n:
            parts = [part.tobytes() for part in np.split(seen, blocks)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(blocks), pa.int32()), pa.array([n] * blocks, pa.int64()), pa.array(parts)],
                ["block", "n", "seen"],
            )

    def add(rows: pa.Table) -> pa.Table:
        seen = np.zeros(WORD_BUCKETS // blocks, "i8")
        for part in rows["seen"]:
            seen += np.frombuffer(part.as_buffer(), "u4")
        return pa.table({"block": rows["block"][:1], "n": [pc.sum(rows["n"]).as_py()], "seen": [seen.tobytes()]})

    schema = "block int, n long, seen binary"
    # One row per block, 8 MB in all however many documents there are.
    totals = docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    if not totals:
        return np.ones(WORD_BUCKETS, "f4")
    seen = np.frombuffer(b"".join(row["seen"] for row in sorted(totals, key=lambda row: row["block"])), "i8")
    return (1 + np.log10((totals[0]["n"] + 1) / (seen + 1))).astype("f4")


def _band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype="u8")
    for row in samples.reshape(BANDS, ROWS).T:
        keys = mix(keys ^ row) + np.arange(BANDS, dtype="u8")
    return keys.view("i8")


def _pair_up(forward: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Choose the first pairs to verify in rows ``bucket, id, mate, marks`` sorted by bucket and id.

    Marks estimate the similarity of a row to the rows before it in its
    bucket. A row is paired with one member of each cluster it seems to belong
    to: the first one that is surely similar, else the closest. These clusters
    become one, so a bucket of n copies gives about n pairs. Links that this
    choice misses are found by ``_missed_links``.

    Runs twice: before the shuffle on the rows that share a task, passing on
    up to 32 rows of each cluster (``forward``), then on what is left of each
    bucket. A bucket that holds most documents so reaches its task as a few
    rows. A pair is a row with a ``mate``; those found earlier pass through.
    """
    sure, shown = 0.86, 32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, marks, size = None, np.zeros((64, MARKS), "u1"), 0
        ids: list[int] = []
        clusters: list[int] = []
        members: list[int] = []
        for batch in batches:
            done = batch.filter(pc.is_valid(batch["mate"]))
            rows = batch.filter(pc.is_null(batch["mate"]))
            packed = np.frombuffer(b"".join(rows["marks"].to_pylist()), "u1").reshape(-1, MARKS // 2)
            own = np.concatenate([packed >> 4, packed & 15], axis=1)
            found: list[tuple[int, int, int]] = []
            passed = np.zeros(len(own), bool)
            for i, (bucket, doc) in enumerate(zip(rows["bucket"].to_pylist(), rows["id"].to_pylist(), strict=True)):
                if bucket != key:
                    key, ids, clusters, members, size = bucket, [], [], [], 0
                near: dict[int, tuple[bool, float, int]] = {}
                joined: list[int] = []
                if size:
                    same = shared_marks(marks[:size], own[i])
                    for j in np.flatnonzero(same >= SIMILARITY).tolist():
                        rank = (bool(same[j] >= sure), -j if same[j] >= sure else float(same[j]), j)
                        near[clusters[j]] = max(near.get(clusters[j], rank), rank)
                    found += [(bucket, ids[j], doc) for _, _, j in near.values()]
                    joined = sorted(near)
                cluster = joined[0] if joined else len(members)
                if len(joined) > 1:
                    members[cluster] = sum(members[c] for c in joined)
                    clusters = [cluster if c in joined else c for c in clusters]
                if cluster == len(members):
                    members.append(0)
                members[cluster] += 1
                if members[cluster] <= shown:
                    if size == len(marks):
                        marks = np.concatenate([marks, np.zeros_like(marks)])
                    marks[size] = own[i]
                    ids.append(doc)
                    clusters.append(cluster)
                    size += 1
                    passed[i] = forward
            yield done
            yield rows.filter(pa.array(passed))
            if found:
                columns = [pa.array(column, pa.int64()) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(found), pa.binary())], names=batch.schema.names)

    return run


def _missed_links(signed: DataFrame, roots: DataFrame, docs: DataFrame, idf: Broadcast) -> DataFrame:
    """Links ``a``, ``b`` between similar texts of one bucket that are in different classes so far.

    ``signed`` has ``id``, ``buckets``, ``marks`` and ``n_words``, ``roots``
    the class of each linked ``id``. A bucket's largest class and its other
    rows are cut into blocks, and every two blocks that can hold a link meet in
    a part of bounded size. Each row brings its text there, so pairs are
    verified where they are found.
    """
    classed = signed.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    rows = classed.select(F.explode("buckets").alias("bucket"), "id", "root", "n_words")
    classes = rows.groupBy("bucket", "root").agg(
        F.count("*").alias("n"), (F.count("*") / PART_ROWS + F.sum("n_words") / PART_WORDS).alias("size")
    )
    by_size, size = F.struct("n", "root"), F.max_by("size", F.struct("n", "root"))
    mixed = (
        classes.groupBy("bucket")
        .agg(F.max_by("root", by_size).alias("main"), F.ceil(size).alias("own"), F.ceil(F.sum("size") - size).alias("others"), F.count("*").alias("n"))
        .where("n > 1").select("bucket", "main", "own", F.greatest("others", F.lit(1)).alias("others"))
    )
    in_main, place = F.col("root") == F.col("main"), F.xxhash64("id")
    block = F.when(in_main, F.pmod(place, "own")).otherwise(F.col("own") + F.pmod(place, "others"))
    met = F.sequence(F.when(in_main, F.col("own")).otherwise(0), F.col("own") + F.col("others") - 1)
    visits = rows.join(mixed, "bucket").select("bucket", "id", "root", block.alias("block"), F.explode(met).alias("met"))
    facts = _texts(visits.select("id"), docs).join(signed.select("id", "buckets", "marks"), "id")
    part = ["bucket", "low", "high"]
    dealt = (
        visits.join(facts, "id")
        .select("bucket", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "block", "id", "root",
                "buckets", "marks", "text")
        .repartition(*part).sortWithinPartitions(*part)
    )

    def links(rows: pa.Table) -> Iterator[tuple[int, int]]:
        bucket, low, high = (rows[c][0].as_py() for c in part)
        block, ids, root = rows["block"].to_numpy(), rows["id"].to_numpy(), rows["root"].to_numpy().copy()
        buckets = rows["buckets"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        packed = np.frombuffer(b"".join(rows["marks"].to_pylist()), "u1").reshape(-1, MARKS // 2)
        marks = np.concatenate([packed >> 4, packed & 15], axis=1)
        shingled = functools.cache(lambda i: shingles(next(word_hashes(rows["text"].slice(i, 1).combine_chunks())), idf.value))
        for i in np.flatnonzero(block == low).tolist():
            others = np.flatnonzero((block == high) & (root != root[i]))
            others = others[others > i] if low == high else others
            # Texts that share several buckets are compared in the first of them.
            others = others[buckets[others, (buckets[others] == buckets[i]).argmax(axis=1)] == bucket]
            same = shared_marks(marks[others], marks[i])
            for k in np.argsort(-same)[: np.count_nonzero(same >= POSSIBLE)].tolist():
                j = int(others[k])
                if root[j] != root[i] and similarity(shingled(i), shingled(j)) >= SIMILARITY:
                    root[root == root[j]] = root[i]
                    yield int(ids[i]), int(ids[j])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            tables = [rest, batch and pa.Table.from_batches([batch])]
            table = pa.concat_tables([x for x in tables if x]) if any(tables) else None
            if table is None:
                continue
            keys = np.stack([table[c].to_numpy() for c in part])
            starts = np.flatnonzero(np.append(True, (np.diff(keys) != 0).any(axis=0)))
            # The last part may go on in the next batch.
            ends = np.append(starts, len(table)) if batch is None else starts
            rest = table.slice(int(ends[-1]))
            found = [link for a, b in itertools.pairwise(ends.tolist()) if b - a > 1 for link in links(table.slice(a, b - a))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*found, strict=True)], ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def _texts(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``text`` of documents among ``ids`` and of some others, stored.

    A table of at most a million numbers tells which are needed.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(1 << 20)).alias("slot")
    texts = docs.select(F.col("doc_id").alias("id"), "text").select("*", slot)
    return stored(texts.join(F.broadcast(ids.select(slot).distinct()), "slot", "left_semi").select("id", "text"), "paired-texts")


def _signatures(docs: DataFrame, idf: Broadcast) -> DataFrame:
    """For every row its ``id``, a digest of its words, their number, its bucket per band and its marks."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, keys, marks, sizes = [], [], [], []
            for words in word_hashes(batch["text"]):
                digests.append(hashlib.blake2b(words.tobytes(), digest_size=16).hexdigest())
                sizes.append(len(words))
                own = shingles(words, idf.value)
                keys.append(_band_keys(weighted_samples(*own)) if len(words) else None)
                marks.append(shingle_marks(*own) if len(words) else None)
            columns = [pa.array(digests, pa.string()), pa.array(keys, pa.list_(pa.int64())), pa.array(marks, pa.binary())]
            names = ["id", "words_key", "buckets", "marks", "n_words"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, pa.array(sizes, pa.int64())], names)

    return docs.select("doc_id", "text").mapInArrow(
        sign, "id long, words_key string, buckets array<long>, marks binary, n_words long"
    )


def _verified(pairs: DataFrame, docs: DataFrame, idf: Broadcast) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose whole texts are similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            similar = []
            for i, (left, words) in enumerate(zip(batch["a"].to_pylist(), word_hashes(batch["text_b"]), strict=True)):
                if left != last:
                    last, known = left, shingles(next(word_hashes(batch["text_a"][i : i + 1])), idf.value)
                similar.append(similarity(known, shingles(words, idf.value)) >= SIMILARITY)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    needed = _texts(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs)
    left, right = needed.toDF("a", "text_a"), needed.toDF("b", "text_b")
    both = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Put documents that are linked by a similarity of 0.8 or more into one class.

    Takes ``doc_id`` and ``text``; returns for every row ``doc_id``,
    ``class_id`` (the smallest id of the class), ``class_size`` (rows) and
    ``kept`` (true for that smallest id). Texts are compared by their words in
    lower case, so texts with the same words are always in one class, and all
    texts without words are in one. Where the only ids of a text are null, so
    is its class.
    """
    idf = docs.sparkSession.sparkContext.broadcast(word_rarity(docs))
    signed = stored(_signatures(docs, idf), "signatures")
    firsts = signed.groupBy("words_key").agg(F.min("id").alias("first"))
    ids = stored(signed.select("id", "words_key").join(firsts, "words_key").select("id", "first"), "first-ids")
    buckets = (
        signed.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
        .select(F.explode("buckets").alias("bucket"), "id", F.lit(None).cast("long").alias("mate"), "marks")
    )
    for forward in (True, False):
        sorted_ = buckets.sortWithinPartitions("bucket", "id")
        buckets = sorted_.mapInArrow(_pair_up(forward), buckets.schema)
        buckets = buckets.repartition("bucket") if forward else buckets
    pairs = stored(buckets.select(F.col("id").alias("a"), F.col("mate").alias("b")).distinct(), "pairs")
    roots = connected_components(_verified(pairs, docs, idf))
    unique = signed.join(firsts.select(F.col("first").alias("id")), "id", "left_semi").where("buckets IS NOT NULL")
    missed = stored(_missed_links(unique, roots, docs, idf), "missed-links")
    if not missed.isEmpty():
        # Classes stand for the links found before.
        roots = connected_components(missed.unionByName(roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))
    classed = ids.join(roots.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("root", "first").alias("class_id")
    )
    sizes = classed.groupBy(F.col("class_id").alias("class")).agg(F.count("*").alias("class_size"))
    return classed.join(sizes, F.col("class_id").eqNullSafe(F.col("class"))).select(
        "doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, all columns as they were."""
    gone = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
