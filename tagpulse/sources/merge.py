"""Keyed upsert into a date-partitioned parquet table.

Rows of the update replace stored rows with the same key and are inserted
otherwise. Only the date partitions the update touches are read and
rewritten, through dynamic partition overwrite: Spark writes the new
partition files to a staging folder and moves them in at job commit, after
deleting the old ones, so a reader can miss a date for that moment. A re-run of
the same update gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tagpulse.functions.epoch import utc_date


def _read_existing(df: DataFrame, path: str, schema: str) -> DataFrame | None:
    try:
        existing = df.sparkSession.read.schema(schema).parquet(path)
        existing.limit(1).collect()
        return existing
    except AnalysisException:
        return None


def merge_by_key(updates: DataFrame, path: str, keys: list[str], schema: str, time_col: str = "time") -> None:
    """Upsert ``updates`` into the table at ``path``, partitioned by ``dt`` = UTC date of ``time_col``.

    ``schema`` is the stored schema including ``dt``. The key must determine
    ``dt`` (it contains ``time_col``), so a key lives in exactly one partition.
    """
    columns = [c.strip().split()[0] for c in schema.split(",")]
    values = [c for c in columns if c not in keys and c != "dt"]
    dated = updates.withColumn("dt", utc_date(F.col(time_col))).select(*columns)
    existing = _read_existing(updates, path, schema)
    if existing is None:
        dated.hint("rebalance", "dt").write.mode("append").partitionBy("dt").parquet(path)
        return
    touched = dated.select("dt").distinct()
    old = existing.join(touched, "dt", "left_semi")
    new = dated.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values], F.lit(True).alias("_hit"))
    merged = old.join(new, keys, "full_outer").select(
        *keys,
        *[F.when(F.col("_hit"), F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in values],
    )
    merged = merged.withColumn("dt", utc_date(F.col(time_col))).select(*columns)
    (
        merged.hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )


def compact_store(spark: SparkSession, path: str, schema: str, sort_by: tuple[str, ...] = ("name", "time")) -> None:
    """Rewrite every date partition of the store at ``path`` into one file, or several where it is large.

    Every record is kept exactly once. Readers can miss a date for the moment in
    which its files are replaced.
    """
    store = spark.read.schema(schema).parquet(path)
    (
        store.hint("rebalance", "dt")
        .sortWithinPartitions("dt", *sort_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )
