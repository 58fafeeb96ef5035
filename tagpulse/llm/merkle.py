"""A manifest of a dataset as a hash tree, with a proof for every row.

The rows of each group are the leaves of a tree; the groups' roots are the
leaves of a last tree above them. Positions within a level are numbered, so a
node's siblings stand a fixed number of rows before and after it: lag and lead
columns fetch them, masked by the node's place among its siblings. The first
child then hashes the parent. Rows are cut into blocks that hold whole
subtrees, so a group of any size is spread over tasks, and one sort serves all
levels of a block. The blocks' tops are the leaves of the next pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import number_in_group, stored

FANOUT = 2
BLOCK_LEVELS = 10


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the strings in a row."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, or ``-`` if null, so that no two rows read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _div(value: Column, by: int) -> Column:
    return F.call_function("div", value, F.lit(by))


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with ``top``, the root of their block, and ``path`` up to it.

    Takes ``tree``, ``place`` (from 0), ``size`` (nodes of the tree) and ``node``.
    Levels above a tree's root add nothing.
    """
    block = _div(F.col("place"), fanout**levels)
    rows = Window.partitionBy("tree", block).orderBy("place")
    nodes = nodes.withColumn("_node0", F.col("node"))
    for level in range(levels):
        # The rows between two nodes of this level; only a node's first leaf holds it.
        step = fanout**level
        slot = _div(F.col("place"), step) % fanout
        node, none = F.col(f"_node{level}"), F.lit("")
        before = [F.when(slot >= k, F.lag(node, k * step).over(rows)) for k in range(fanout - 1, 0, -1)]
        after = [F.when(slot < fanout - k, F.lead(node, k * step).over(rows)) for k in range(1, fanout)]
        siblings = F.struct(
            F.concat(*[F.coalesce(x, none) for x in before]).alias("before"),
            F.concat(*[F.coalesce(x, none) for x in after]).alias("after"),
        )
        inner = F.col("size") > step
        parent = F.when(inner, digest(node, F.col(f"_side{level}.after"))).otherwise(node)
        nodes = nodes.withColumn(f"_side{level}", F.when(node.isNotNull() & inner, siblings)).withColumn(
            f"_node{level + 1}", F.when(F.col("place") % (step * fanout) == 0, parent)
        )
    # A leaf's path is held by the first leaves of its nodes, the nearest such rows up to its own.
    so_far = rows.rowsBetween(Window.unboundedPreceding, 0)
    path = [F.last(f"_side{level}", ignorenulls=True).over(so_far) for level in range(levels)]
    top = F.last(f"_node{levels}", ignorenulls=True).over(so_far)
    kept = [c for c in nodes.columns if not c.startswith(("_node", "_side"))]
    return nodes.select(*kept, block.alias("block"), top.alias("top"), F.filter(F.array(*path), F.isnotnull).alias("path"))


def hash_trees(nodes: DataFrame, fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The root of every node's tree and the siblings on the way there.

    Takes ``tree``, ``place`` (gapless from 0 within the tree) and ``node`` (a
    digest) and other columns without a leading underscore, which stay. While
    a level has several nodes, every ``fanout`` consecutive ones become the
    digest of their hex text; the last run may have fewer, even one. Returns the
    input's columns, ``root`` and ``path``. A tree's only node is its root.
    """
    sizes = stored(nodes.groupBy("tree").agg(F.count("*").alias("size")), "tree-sizes")
    largest = sizes.agg(F.max("size")).first()[0] or 0
    height = next((h for h in range(1, levels) if fanout**h >= largest), levels)
    climbed = _climb(nodes.join(sizes, "tree"), fanout, height)
    if largest <= fanout**height:
        return climbed.withColumnRenamed("top", "root").drop("size", "block")
    first = F.col("place") % fanout**levels == 0
    tops = stored(climbed.where(first).select("tree", F.col("block").alias("place"), F.col("top").alias("node")), "tree-tops")
    above = hash_trees(tops, fanout, levels).select("tree", F.col("place").alias("block"), "root", F.col("path").alias("_above"))
    return (
        climbed.join(above, ["tree", "block"])
        .withColumn("path", F.concat("path", "_above"))
        .drop("size", "block", "top", "_above")
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path give."""
    return F.aggregate(path, leaf, lambda node, side: digest(side["before"], node, side["after"]))


def manifest(leaves: DataFrame, fanout: int = FANOUT, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Every row's proof that it belongs to the dataset.

    Takes ``group`` (a string or null), ``doc_id``, ``leaf`` (the row's
    digest) and any other columns, which stay. Within a group leaves ascend by
    ``doc_id``, nulls first; rows that share an id by ``leaf``. Groups ascend
    bytewise, null first. Adds ``subroot`` (the group's root), ``root`` (the
    dataset's) and ``path`` from the leaf to the latter, in place of input
    columns of these names.
    """
    # A prefix parts the null group from one named by an empty string and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit("-")).alias("tree")
    named = stored(leaves.select(F.struct(*leaves.columns).alias("row"), tree, "doc_id", "leaf"), "leaves")
    placed = number_in_group(named, ["tree"], ["doc_id", "leaf"], "place").withColumnRenamed("leaf", "node")
    rows = stored(hash_trees(placed, fanout, levels), "proofs")
    tops = rows.where("place = 0").select(F.col("tree").alias("of"), F.col("root").alias("node"), F.lit("").alias("tree"))
    above = hash_trees(number_in_group(tops, ["tree"], ["of"], "place"), fanout, levels)
    above = above.select(F.col("of").alias("tree"), F.col("root").alias("top"), F.col("path").alias("above"))
    new = {"subroot": F.col("root"), "root": F.col("top"), "path": F.concat("path", "above")}
    return rows.join(above, "tree").select(
        *(F.col("row")[c].alias(c) for c in leaves.columns if c not in new), *(value.alias(c) for c, value in new.items())
    )
