"""Removing passages of lines that occur again, from all documents but the first.

The lines of all documents form sequences of line ids, whose suffixes are
sorted by prefix doubling: ranks by the first 2^k lines follow from pairs of
ranks by 2^(k-1) lines, and every round is one distributed sort. Neighbours in
that order with a common prefix of a passage's length are its copies.

A passage counts from ``min_words`` words on. Every line of a longer one lies in
a stretch of it that has so many words and loses them without its first or
without its last line. So comparing those stretches finds whole passages, and
rounds end at the logarithm of ``min_words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.mixing import count_words
from tagpulse.llm.tables import number_in_group, stored

MIN_WORDS = 50


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: ``doc``, ``line`` (place in the text), its id and words."""
    rows = docs.select(F.col("doc_id").alias("doc"), F.posexplode(F.split("text", "\n")).alias("line", "value"))
    value = F.col("value")
    uneven = value.startswith(" ") | value.endswith(" ")
    for space in ("  ", "\t", "\r", "\v", "\f"):
        uneven |= value.contains(space)
    # Where single blanks part the words, counting blanks is enough and much cheaper.
    blanks = F.length("value") - F.length(F.replace("value", F.lit(" "), F.lit("")))
    words = F.when(uneven, count_words(value)).otherwise(blanks + 1)
    return rows.where("value <> ''").select("doc", "line", F.md5("value").alias("id"), words.alias("words")).where("words > 0")


def _sorted_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each combination of ``keys`` that occurs twice or more, with its place in sorted order as ``new``."""
    repeated = rows.groupBy(*keys).count().where("count > 1").select(*keys, F.lit(0).alias("_all"))
    return number_in_group(repeated, ["_all"], keys, "new").drop("_all")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to remove: ``doc`` and ``line`` (from 0) of every later copy of a passage.

    A passage is a run of lines with ``min_words`` words or more, lines
    without words left aside. Its first copy, by document id and place, stays.
    """
    lines = stored(_lines(docs), "lines")
    in_doc = Window.partitionBy("doc")
    places = (
        lines.withColumn("at", F.row_number().over(in_doc.orderBy("line")))
        .join(_sorted_ranks(lines, ["id"]).withColumnRenamed("new", "rank"), "id")
        # Lines that occur once end a run; lines of a run follow each other.
        .withColumn("run", F.col("at") - F.row_number().over(in_doc.orderBy("at")))
        .withColumn("before", F.sum("words").over(Window.partitionBy("doc", "run").orderBy("at")) - F.col("words"))
    )
    # How many lines make a passage from each line on, or null where the run ends too early, and
    # how many there can be before the passage has enough words without that line.
    ahead = Window.partitionBy("doc", "run").orderBy("before").rangeBetween(0, min_words - 1)
    enough = F.max(F.col("before") + F.col("words")).over(ahead) >= F.col("before") + min_words
    after = Window.partitionBy("doc", "run").orderBy(F.col("before") + F.col("words")).rangeBetween(0, min_words - 1)
    needed = F.when(enough, F.count("*").over(ahead))
    most = F.when(enough, F.greatest(needed, F.count("*").over(after)))
    suffixes = places = stored(
        places.select("doc", "run", "at", "line", "rank", needed.alias("needed"), most.alias("most")), "suffixes"
    )

    found, length = None, 1
    while True:
        following = suffixes.select("doc", "run", F.col("at").alias("other"), F.col("rank").alias("next"))
        # Two ranks that overlap cover a prefix of any length up to twice that of the ranks.
        due = suffixes.where((F.col("most") >= length) & (F.col("needed") < 2 * length))
        sizes = F.sequence(F.greatest("needed", F.lit(length)), F.least("most", F.lit(2 * length - 1)))
        due = due.withColumn("needed", F.explode(sizes))
        due = due.withColumn("other", F.col("at") + F.col("needed") - length).join(following, ["doc", "run", "other"])
        prefix = ["needed", "rank", "next"]
        first = due.groupBy(*prefix).agg(F.count("*").alias("copies"), F.min(F.struct("doc", "at")).alias("first"))
        later = due.join(first.where("copies > 1"), prefix).where(F.struct("doc", "at") != F.col("first"))
        later = later.select("doc", "at", "needed")
        found = later if found is None else found.unionByName(later)
        if suffixes.where(F.col("most") >= 2 * length).isEmpty():
            break
        pairs = suffixes.withColumn("other", F.col("at") + length).join(following, ["doc", "run", "other"])
        pairs = stored(pairs.select("doc", "run", "at", "rank", "next", "needed", "most"), "rank-pairs")
        doubled = pairs.join(_sorted_ranks(pairs, ["rank", "next"]), ["rank", "next"])
        suffixes = stored(doubled.select("doc", "run", "at", F.col("new").alias("rank"), "needed", "most"), "suffixes")
        length *= 2
    covered = found.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("needed") - 1)).alias("at")).distinct()
    return places.select("doc", "at", "line").join(covered, ["doc", "at"]).select("doc", "line")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id`` and ``text`` of every document without later copies of passages.

    ``n_removed`` counts the lines taken out. Null and empty texts stay as
    they are. Documents must have distinct ids; those without one are left alone.
    """
    gone = repeated_lines(docs.where("doc_id IS NOT NULL"), min_words)
    gone = gone.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_set("line").alias("gone"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    return docs.select("doc_id", "text").join(gone, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
