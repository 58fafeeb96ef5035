"""Finding documents with equal texts by exchanging compressed fingerprints.

Each input partition sorts the 64-bit fingerprints of its texts and sends them,
Golomb coded, to the owner of their range. Owners answer with one bit per
fingerprint: seen elsewhere or not. Only texts whose fingerprint repeats are
then shuffled and compared byte by byte, so fingerprints that collide by chance
cost a comparison and never a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import stored, stored_in_buckets

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def golomb_encode(values: np.ndarray, bits: int) -> tuple[bytes, bytes]:
    """Code ascending unsigned 64-bit values: gaps as unary quotients and ``bits``-bit remainders."""
    gaps = np.diff(values, prepend=np.uint64(0))
    ends = np.cumsum((gaps >> np.uint64(bits)).astype("i8") + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, "u1")
    unary[ends] = 1
    low = gaps & np.uint64((1 << bits) - 1)
    digits = (low[:, None] >> np.arange(bits, dtype="u8")) & np.uint64(1)
    return np.packbits(unary).tobytes(), np.packbits(digits.astype("u1")).tobytes()


def golomb_decode(unary: bytes, low: bytes, count: int, bits: int) -> np.ndarray:
    """The values that ``golomb_encode`` coded."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, "u1")))
    high = (np.diff(ends, prepend=-1) - 1).astype("u8") << np.uint64(bits)
    digits = np.unpackbits(np.frombuffer(low, "u1"))[: count * bits].reshape(count, bits).astype("u8")
    return np.cumsum(high + (digits << np.arange(bits, dtype="u8")).sum(axis=1, dtype="u8"), dtype="u8")


def fold_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def _fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, the input partition ``part``, fingerprint ``fp`` and SHA-256 of every text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [hashlib.sha256((t or "").encode().lower()).digest() for t in batch["text"].to_pylist()]
            short = np.frombuffer(b"".join(s[:8] for s in sums), "<i8")
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(short), pa.array([s.hex() for s in sums], pa.string())],
                ["doc_id", "part", "fp", "text_sha256"],
            )

    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        hashed, "doc_id long, part int, fp long, text_sha256 string"
    )


def _owner_bounds(values: np.ndarray, owners: int) -> np.ndarray:
    """Where each owner's range of fingerprints starts and ends in sorted ``values``."""
    starts = np.array([(k << 64) // owners for k in range(owners)], "u8")
    return np.append(np.searchsorted(values, starts), len(values))


def _marked(prints: DataFrame, owners: int) -> DataFrame:
    """``doc_id``, ``text_sha256`` and whether the fingerprint occurs more than once, for every row.

    Only coded lists and their answers travel where ``prints`` is bucketed by ``part``.
    """

    def send(part: pa.Table) -> pa.Table:
        values = np.unique(part["fp"].to_numpy().view("u8"))
        at, rows = _owner_bounds(values, owners), []
        for owner in np.flatnonzero(np.diff(at)):
            own = values[at[owner] : at[owner + 1]] - np.uint64((int(owner) << 64) // owners)
            bits = min(63, max(1, ((1 << 64) // owners // len(own)).bit_length() - 1))
            rows.append((int(owner), part["part"][0].as_py(), len(own), bits, *golomb_encode(own, bits)))
        columns = zip(*rows, strict=True)
        types = [pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["owner", "part", "n", "bits", "high", "low"],
        )

    def answer(sent: pa.Table) -> pa.Table:
        lists = [golomb_decode(r["high"], r["low"], r["n"], r["bits"]) for r in sent.to_pylist()]
        _, which, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        again = np.split(times[which] > 1, np.cumsum([len(x) for x in lists])[:-1])
        return pa.table({
            "part": sent["part"], "owner": sent["owner"], "n": sent["n"],
            "seen": pa.array([np.packbits(x).tobytes() for x in again], pa.binary()),
        })

    def mark(part: pa.Table, answers: pa.Table) -> pa.Table:
        own = part["fp"].to_numpy().view("u8")
        values, which, times = np.unique(own, return_inverse=True, return_counts=True)
        bits = [
            np.unpackbits(np.frombuffer(r["seen"], "u1"))[: r["n"]]
            for r in sorted(answers.to_pylist(), key=lambda r: r["owner"])
        ]
        repeated = (np.concatenate(bits) > 0) | (times > 1)
        return part.select(["doc_id", "text_sha256"]).append_column("suspect", pa.array(repeated[which]))

    sent = prints.select("part", "fp").groupBy("part").applyInArrow(
        send, "owner int, part int, n int, bits int, high binary, low binary"
    )
    answers = sent.groupBy("owner").applyInArrow(answer, "part int, owner int, n int, seen binary")
    return (
        prints.groupBy("part").cogroup(answers.groupBy("part"))
        .applyInArrow(mark, "doc_id long, text_sha256 string, suspect boolean")
    )


def equal_texts(docs: DataFrame, owners: int | None = None) -> DataFrame:
    """Group the documents whose texts are identical but for the case of A-Z.

    Takes ``doc_id`` and ``text``; returns for every row ``doc_id``,
    ``keep_id`` (the largest id of its group), ``group_size`` (rows),
    ``kept`` and ``text_sha256`` of the folded text. Null and empty texts are
    equal. A row repeated with its id counts in the size, and all its repeats
    carry the same verdict. ``owners`` is the number of fingerprint ranges,
    by default one per shuffle partition.
    """
    spark = docs.sparkSession
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with stored_in_buckets(_fingerprints(docs), "part", "fingerprints") as prints:
        marked = stored(_marked(prints, owners), "marked-fingerprints")
    # A stored table has a known size: while it is small, Spark broadcasts it and only suspects' texts move.
    suspects = stored(marked.where("suspect").select("doc_id").distinct(), "suspects")
    groups = (
        docs.select("doc_id", "text")
        .join(suspects, docs["doc_id"].eqNullSafe(suspects["doc_id"]), "left_semi")
        .groupBy(fold_ascii(F.col("text")).alias("folded"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    single = marked.where("NOT suspect").select("doc_id", "text_sha256")
    grouped = marked.where("suspect").select("doc_id", "text_sha256").join(groups, "text_sha256", "left")
    return grouped.unionByName(single, allowMissingColumns=True).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        "text_sha256",
    )


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    The row with the largest id stays. Where ids are null or repeat, any one
    of the rows that tie stays.
    """
    groups = stored(equal_texts(docs), "equal-texts")
    gone = groups.where("NOT kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    if groups.where("kept").groupBy("text_sha256").count().where("count > 1").isEmpty():
        return left
    return left.withColumn("_folded", fold_ascii(F.col("text"))).dropDuplicates(["_folded"]).drop("_folded")
