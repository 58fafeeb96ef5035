"""Stored intermediate tables and row numbers that no single task has to compute."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.sources.workspace import new_run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage with files that outlive lost executors, and fixes values
    such as partition ids that a second run of the plan could change.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_in_buckets(df: DataFrame, column: str, name: str) -> Iterator[DataFrame]:
    """``df`` stored so that grouping or joining it by ``column`` needs no shuffle.

    Bucketed files need a table in the session's catalog, which lasts as long
    as the ``with`` block. Its files lie in the shared work folder.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def number_in_group(df: DataFrame, group: list[str], order: list[str], column: str) -> DataFrame:
    """Number the rows of each group from 0 in the given order, in the new long ``column``.

    Rows are range partitioned by group and order, so a group of any size is
    spread over tasks; the number is the place within the task plus the
    group's rows in earlier tasks. Group columns must not be null. Rows that
    tie in all order columns get different numbers in any order.
    """
    keys = list(dict.fromkeys([*group, *order]))
    placed = stored(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id()),
        column,
    )
    spans = placed.groupBy("_part", *group).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = spans.select(
        "_part", *group, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    return (
        placed.join(shifts, ["_part", *group])
        .withColumn(column, F.col("_row") + F.col("_shift"))
        .select(*df.columns, column)
    )
