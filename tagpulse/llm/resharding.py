"""Changing the number of shards while moving as few bytes as possible.

Moving documents from old to new shards is a minimum-cost flow: a document that
stays costs nothing, one that moves costs its bytes, whichever shard it goes
to. Such a flow is cheapest when every shard over its capacity gives away its
smallest documents, and when spare places go to the shards that would have to
give away the largest ones. Spark ranks the documents; the flow itself is
solved on one row per shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm.tables import number_in_group, stored
from tagpulse.sources.workspace import new_run_dir

#: A block of documents: old shard, first and last place by size there (exclusive), new shard.
Transfer = tuple[int, int, int, int]


def capacities(held: dict[int, int], shards: int, edge: dict[int, int]) -> dict[int, int]:
    """Documents each new shard is to hold, at most one apart.

    ``held`` counts documents per old shard; ``edge`` is the size of the
    document that a shard keeps if it gets a spare place.
    """
    least, spare = divmod(sum(held.values()), shards)
    first = sorted(range(shards), key=lambda shard: (held.get(shard, 0) <= least, -edge.get(shard, 0), shard))
    return {shard: least + (shard in first[:spare]) for shard in range(shards)}


def transfers(held: dict[int, int], wanted: dict[int, int]) -> list[Transfer]:
    """The cheapest blocks to move so that each shard holds what is ``wanted``."""
    missing = [[shard, n - held.get(shard, 0)] for shard, n in sorted(wanted.items()) if n > held.get(shard, 0)]
    moves: list[Transfer] = []
    for shard, n in sorted(held.items()):
        at, over = 0, n - min(n, wanted.get(shard, 0))
        while at < over:
            to, room = missing[-1]
            end = min(over, at + room)
            moves.append((shard, at, end, to))
            missing[-1][1] -= end - at
            if not missing[-1][1]:
                missing.pop()
            at = end
    return moves


def file_shards(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with ``old_shard``, the number of the file that holds each row, and ``old_row``, its place there.

    They replace columns of these names.
    """
    table = spark.read.parquet(path)
    kept = [c for c in table.columns if c.lower() not in ("old_shard", "old_row")]
    rows = table.select(*kept, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("old_row"))
    # One row per file.
    files = sorted(row[0] for row in rows.select("_file").distinct().collect())
    numbers = spark.createDataFrame(list(enumerate(files)), "old_shard int, _file string")
    return rows.join(F.broadcast(numbers), "_file").select(*kept, "old_shard", "old_row")


def reshard(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in one of ``shards`` shards whose row counts are at most one apart.

    Takes ``doc_id``, ``text`` and ``old_shard`` (a number from 0, not null);
    returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16 for the
    id and length), ``text_crc32``, ``old_shard``, ``shard`` and ``slot`` (place in
    the shard by id, from 0 without gaps). A null text counts as empty;
    repeated rows are placed like others. A column ``old_row`` passes through.
    """
    row = ["old_row"] if "old_row" in docs.columns else []
    # Stored, as dividing rows into ranges reads them twice, and texts are long.
    sized = stored(docs.select("doc_id", *_digests(), "old_shard", *row), "sizes")
    ranked = stored(number_in_group(sized, ["old_shard"], ["size", "doc_id", *row], "rank"), "ranked-sizes")
    # One row per shard each.
    held = {row[0]: row[1] for row in ranked.groupBy("old_shard").count().collect()}
    least = sum(held.values()) // shards
    counts = ranked.groupBy("old_shard").agg(F.count("*").alias("n"))
    at_edge = ranked.join(counts, "old_shard").where(F.col("rank") == F.col("n") - least - 1)
    edge = {row[0]: row[1] for row in at_edge.select("old_shard", "size").collect()}
    moves = transfers(held, capacities(held, shards, edge))
    table = docs.sparkSession.createDataFrame(moves, "_from int, _start long, _end long, _to int")
    rank = F.col("rank")
    moved = (F.col("old_shard") == F.col("_from")) & (rank >= F.col("_start")) & (rank < F.col("_end"))
    # At most one row per old and new shard together.
    placed = ranked.join(F.broadcast(table), moved, "left").withColumn("shard", F.coalesce("_to", "old_shard"))
    return number_in_group(placed.select(*sized.columns, "shard"), ["shard"], ["doc_id"], "slot")


def _digests() -> list[Column]:
    """The ``size`` and ``text_crc32`` of a document."""
    text = F.coalesce("text", F.lit(""))
    return [(F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")]


def _changed(placed: DataFrame) -> DataFrame:
    moved = placed.where("shard <> old_shard")
    return moved.select("shard").union(moved.select("old_shard")).distinct()


def write_changed_shards(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Write the shards that gained or lost documents, one folder ``shard=N`` each, and return the stored rows.

    ``docs`` comes from ``file_shards``, ``placed`` from ``reshard`` over it.
    Each file of a shard ascends by ``doc_id``. Shards that are not written are
    as they were. A column ``shard`` of ``docs`` is replaced.

    What moves between two shards are neighbours in the order of size, so
    every document's shard follows from the bounds of these moves. Only texts
    that move are shuffled; the others are written where they are read, to
    files of their own.
    """
    path = new_run_dir(docs.sparkSession, "shards")
    order = F.struct("size", "doc_id", "old_row")
    # At most one row per old and new shard together.
    moves = (
        placed.where("shard <> old_shard").groupBy(F.col("old_shard").alias("_from"), F.col("shard").alias("_to"))
        .agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    )
    place = F.struct(_digests()[0], "doc_id", "old_row")
    own = docs.drop("shard")
    moved = (F.col("old_shard") == F.col("_from")) & (place >= F.col("_first")) & (place <= F.col("_last"))
    moving = own.join(F.broadcast(moves), moved).select(*own.columns, F.col("_to").alias("shard"))
    staying = own.join(F.broadcast(moves), moved, "left_anti").withColumn("shard", F.col("old_shard"))
    staying = staying.join(F.broadcast(_changed(placed)), "shard", "left_semi").select(moving.columns)
    dealt = staying.unionByName(moving.repartitionByRange("shard", "doc_id"))
    dealt.sortWithinPartitions("shard", "doc_id").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(dealt.schema).parquet(path)


def reshard_files(spark: SparkSession, path: str, shards: int) -> DataFrame:
    """Move the documents of a Parquet table to ``shards`` shards and return what these hold.

    The columns are those of ``reshard``. They are read from the new files of
    shards that changed, and from the old files of the others.
    """
    docs = file_shards(spark, path)
    placed = stored(reshard(docs, shards), "placed")
    written = write_changed_shards(docs, placed).select("doc_id", *_digests(), "old_shard", "shard")
    written = number_in_group(stored(written, "written-sizes"), ["shard"], ["doc_id"], "slot")
    return written.unionByName(placed.join(_changed(placed), "shard", "left_anti").select(written.columns))
