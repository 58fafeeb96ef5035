"""Mixing sources so that small ones weigh more than their size.

A source with a share p of all words gets a weight in proportion to p ** t. At
t = 1 the mixture is the corpus, at t = 0 all sources weigh the same. The
exponent is found by bisection: the smallest one at which no source repeats
more often than allowed, or the one at which the weights have a wanted entropy.

Weights become budgets in words. The largest budget that needs no document left
out is used, so every document appears at least once. Each pass over a source
takes its blocks in an order of its own, and the last pass ends where the
budget does. Sources advance together, each by the same share of its budget, so
every stretch of the training order has the target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import stored

BLOCK_WORDS = 10_000_000
SEED = 17


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def source_weights(
    sources: DataFrame, repetition_limit: float | None = 2.0, entropy: float | None = None
) -> tuple[float, DataFrame]:
    """The exponent, and ``sources(source, words)`` with ``weight`` and ``passes`` over each source.

    Give either a limit on passes (1 or more) or a target ``entropy`` in nats,
    which is clipped to what exponents from 0 to 1 can reach. Sources without
    words weigh nothing and pass once.
    """
    log_words = F.log("words")
    low, high = 0.0, 1.0
    full = sources.where("words > 0")
    while high - low > 1e-6:
        # One job tries 31 exponents, which halves the range five times.
        tried = [low + (high - low) * k / 32 for k in range(1, 32)]
        if entropy is None:
            figures = [F.max(log_words * (t - 1)) - F.min(log_words * (t - 1)) for t in tried]
        else:
            # Powers are taken relative to the largest source to stay within range.
            figures = [
                F.struct(F.sum(F.exp(t * log_words)).alias("z"), F.sum(F.exp(t * log_words) * t * log_words).alias("m"))
                for t in tried
            ]
            figures = [F.log(x["z"]) - x["m"] / x["z"] for x in figures]
        found = full.agg(*(x.alias(f"t{k}") for k, x in enumerate(figures))).first()
        if found[0] is None:
            return 1.0, sources.withColumns({"weight": F.lit(0.0), "passes": F.lit(1.0)})
        limit = entropy if entropy is not None else math.log(repetition_limit)
        too_flat = [t for t, x in zip(tried, found, strict=True) if x > limit]
        low, high = max(too_flat, default=low), min((t for t in tried if t not in too_flat), default=high)
    power = F.exp(high * log_words)
    totals = full.agg(F.sum(power).alias("z"), F.max(F.exp((1 - high) * log_words)).alias("scale"))
    total, scale = totals.first()
    return high, sources.withColumns({
        "weight": F.when(F.col("words") > 0, power / total).otherwise(0.0),
        "passes": F.when(F.col("words") > 0, scale * F.exp((high - 1) * log_words)).otherwise(1.0),
    })


def mix_sources(
    docs: DataFrame,
    repetition_limit: float | None = 2.0,
    entropy: float | None = None,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with the documents of small sources repeated up to their source's budget.

    Takes ``doc_id``, ``text`` and ``source``; all columns pass through, and
    ``mix_pass`` (from 0, over the row's source) and ``mix_order`` are added:
    sorting by ``mix_order`` gives the training order. Rows without a source form one source. A row repeated
    in the input counts as often as it is there. Columns named ``mix_pass`` or
    ``mix_order`` are replaced.
    """
    source, words = F.coalesce("source", F.lit("")), count_words(F.col("text"))
    slim = stored(docs.select(source.alias("source"), "doc_id", words.alias("words")), "mix-words")
    sources = slim.groupBy("source").agg(F.sum("words").alias("words"))
    _, weighted = source_weights(stored(sources, "mix-sources"), repetition_limit, entropy)
    plan = stored(
        weighted.select(
            "source", "weight", F.col("words").alias("total"), F.floor(F.col("passes") + 1e-9).cast("int").alias("whole"),
            (F.col("words") * (F.col("passes") + 1e-9 - F.floor(F.col("passes") + 1e-9))).alias("rest"),
            F.ceil(F.greatest("words", F.lit(1)) / block_words).alias("blocks"),
        ),
        "mix-plan",
    )

    # The last pass takes blocks in a random order until the budget ends, and part of the block where it does.
    block = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), "blocks").alias("block")

    def place(number: str) -> Column:
        """Where a document stands in its block in the pass with this number."""
        return F.xxhash64(F.lit(SEED + 1), number, "doc_id")

    so_far = Window.partitionBy("source", "pass").orderBy(F.xxhash64(F.lit(SEED), "pass", "source", "block"), "block")
    rows = slim.join(plan, "source").select("source", block, place("whole").alias("place"), "words", "rest", "whole")
    # One row per block and pass.
    turns = stored(
        rows.groupBy("source", "block", "rest", "whole").agg(F.sum("words").alias("n"))
        .withColumn("pass", F.explode(F.sequence(F.lit(0), "whole")))
        .withColumn("before", F.sum("n").over(so_far) - F.col("n")),
        "mix-blocks",
    )
    blocks = turns.where("pass = whole").withColumn("within", F.col("rest") - F.col("before"))
    starts = turns.groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "before"))).alias("_starts"))
    cut = blocks.where("within > 0 AND within < n").select("source", "block", "within")
    in_cut = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    ends = (
        rows.join(cut, ["source", "block"]).withColumn("sum", F.sum("words").over(in_cut))
        .where(F.col("sum") <= F.col("within")).groupBy("source", "block").agg(F.max("place").alias("end"))
    )
    least, most = F.lit(-(1 << 63)).cast("long"), F.lit((1 << 63) - 1)
    limits = blocks.join(ends, ["source", "block"], "left").join(starts, ["source", "block"]).select(
        "_starts", F.col("n").alias("_n"),
        F.col("source").alias("_source"), F.col("block").alias("_block"),
        F.when(F.col("within") >= F.col("n"), most).when(F.col("within") <= 0, least)
        .otherwise(F.coalesce("end", least)).alias("_end"),
    )
    sizes = plan.select(
        F.col("source").alias("_source"), F.col("blocks").alias("_blocks"), F.col("whole").alias("_whole"),
        F.col("total").alias("_total"), (F.col("whole") * F.col("total") + F.col("rest")).alias("_budget"),
    )
    own_block = F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), "_blocks")
    last = (place("_whole") <= F.col("_end")) & (F.col("_end") > least)
    passes = F.sequence(F.lit(0), F.col("_whole") - F.when(last, 0).otherwise(1))
    # Places are evenly spread, so they also tell which part of the block's words comes before.
    part = place("mix_pass") / 2.0**64 + 0.5
    used = F.col("mix_pass") * F.col("_total") + F.col("_starts")[F.col("mix_pass")]["before"] + F.col("_n") * part
    share = F.when(F.col("_budget") > 0, F.try_divide(used, F.col("_budget"))).otherwise(part)
    # Columns travel under names of their own, so that none can clash with those used here.
    names = [name for name in docs.columns if name.lower() not in ("mix_pass", "mix_order")]
    carried = [docs[name].alias(f"carried{i}") for i, name in enumerate(names)]
    return (
        docs.select(*carried, "doc_id", source.alias("_source"))
        .join(sizes, "_source")
        .withColumn("_block", own_block)
        .join(limits, ["_source", "_block"])
        .withColumn("mix_pass", F.explode(passes))
        .withColumn("mix_order", (share * 2.0**62).cast("long"))
        .select(*(F.col(f"carried{i}").alias(name) for i, name in enumerate(names)), "mix_pass", "mix_order")
    )
