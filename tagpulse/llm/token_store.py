"""Token ids in Parquet: one list per document, readable by column and by page.

Ids are dictionary encoded (a vocabulary fits one dictionary page), document
ids and lengths are delta encoded. Files hold ascending ranges of document ids
in row groups of a set size; their page indexes let a reader that filters on
``doc_id`` fetch single pages of the token column.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import stored
from tagpulse.llm.tokenizing import slices, word_tokenizer

END_ID = 2


def file_options(row_group_bytes: int = 64 << 20, page_rows: int = 1000) -> dict[str, str]:
    """Parquet writer options of the token files."""
    return {
        "parquet.block.size": str(row_group_bytes),
        "parquet.page.row.count.limit": str(page_rows),
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#doc_id": "false",
        "parquet.enable.dictionary#n_tokens": "false",
    }


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, store the ids in document order and return the stored table.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``part`` (number of the
    id range that holds the document), ``n_tokens`` and ``token_ids``. Each
    list ends with ``end_id``, so a null or empty text gives just that. Rows
    that share an id stay separate, in any order. A null id sorts first.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                ids, ends = tokenizer.encode(part["text"], end_id)
                bounds = np.concatenate([[0], ends])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype("i4")), pa.array(ids.view("<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["part"], pa.array(np.diff(bounds)), lists],
                    ["doc_id", "part", "n_tokens", "token_ids"],
                )

    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("part", F.spark_partition_id())
    )
    schema = "doc_id long, part int, n_tokens long, token_ids array<int>"
    return stored(ordered.mapInArrow(encode, schema), "tokens", **file_options())


def token_index(tokens: DataFrame) -> DataFrame:
    """Where each stored document lies in the stream of all ids, read back from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers).
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["token_ids"]
            ids, at = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            sizes = pa.array(np.diff(at).astype("i8"))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], sizes, pa.array(sums, pa.int64())],
                ["doc_id", "part", "n_tokens", "ids_crc32"],
            )

    sums = tokens.select("doc_id", "part", "token_ids").mapInArrow(
        digest, "doc_id long, part int, n_tokens long, ids_crc32 long"
    )
    # One row per stored range: the ids in all ranges before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    shifts = ranges.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sums.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(shifts, "part")
        .select("doc_id", (F.col("shift") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )
