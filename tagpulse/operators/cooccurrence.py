"""The co-mention graph of hashtags: pair counts, connected components and PageRank.

Posts are first reduced to their set of distinct folded tags and identical
sets are counted together (``tag_sets``). Everything downstream works on the
membership of tags in those weighted sets, so the work grows with the number
of tag occurrences, never with the square of the tags in a post: components
propagate labels through sets, and PageRank spreads each set's score to its
members by subtraction instead of by enumerating pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import fold, is_hashtag, token_array
from tagpulse.sources.watchlist import Watchlist
from tagpulse.sources.workspace import checkpoint_root


def post_tag_sets(posts: DataFrame, keep: Column) -> DataFrame:
    """Per post row, the sorted distinct folded tokens for which ``keep(word)`` holds."""
    tags = F.array_sort(F.array_distinct(F.transform(F.filter(token_array(F.col("text")), keep), fold)))
    return posts.select(tags.alias("tags"))


def tag_sets(posts: DataFrame, keep) -> DataFrame:
    """Distinct non-empty tag sets with ``rows``, the number of post rows holding exactly that set."""
    sets = post_tag_sets(posts, keep).where(F.size("tags") > 0)
    return sets.groupBy("tags").agg(F.count(F.lit(1)).alias("rows"))


def watched_keep(watchlist: Watchlist):
    tags = watchlist.upper_tags
    return lambda w: is_hashtag(w) & fold(w).isin(tags)


def hashtag_keep(w: Column) -> Column:
    return is_hashtag(w) & (w != F.lit("#"))


def tag_pairs(sets: DataFrame) -> DataFrame:
    """Posts per unordered pair of different tags (``tag_a < tag_b``).

    Used for watched tags, where a set holds at most as many tags as the
    watchlist; pairs are emitted once per distinct set, weighted by its rows.
    """
    pairs = F.flatten(
        F.transform(
            F.col("tags"),
            lambda a, i: F.transform(F.slice(F.col("tags"), i + 2, F.size("tags")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
        )
    )
    exploded = sets.select(F.explode(pairs).alias("p"), "rows")
    return exploded.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.sum("rows").alias("posts")
    )


def membership(sets: DataFrame) -> DataFrame:
    """One row per (set, tag) with the set's weight ``rows`` and size ``k``.

    The sorted tag array itself identifies the set, so distinct sets never collide.
    """
    return sets.select(
        F.col("tags").alias("set_id"), F.explode("tags").alias("tag"), "rows", F.size("tags").alias("k")
    )


def connected_components(sets: DataFrame, rounds_per_check: int = 4) -> DataFrame:
    """Each tag with the smallest tag of its component and the component's size.

    Labels start as the tags themselves; each round every set takes the
    smallest label of its members (a window over the set) and every tag the
    smallest label of its sets. A round reads the previous labels once, so
    ``rounds_per_check`` rounds run as one job; labels are then checkpointed
    and compared with the last checkpoint, and the loop ends when none changed.
    Before each check every tag takes the label of its label, so long chains
    need few rounds.
    """
    checkpoint_root(sets.sparkSession)
    member = membership(sets).select("set_id", "tag").checkpoint()
    labels = member.select("tag").distinct().withColumn("label", F.col("tag")).checkpoint()
    in_set = Window.partitionBy("set_id")
    while True:
        current = labels
        for _ in range(rounds_per_check):
            set_min = member.join(current, "tag").withColumn("set_label", F.min("label").over(in_set))
            current = set_min.groupBy("tag").agg(F.min("set_label").alias("label"))
        current = current.checkpoint()
        further = current.select(F.col("tag").alias("label"), F.col("label").alias("_next"))
        current = current.join(further, "label").select("tag", F.col("_next").alias("label")).checkpoint()
        before = labels.withColumnRenamed("label", "_before")
        changed = current.join(before, "tag").where(F.col("label") != F.col("_before")).limit(1).count()
        labels = current
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("tag").alias("hashtag"), F.col("label").alias("component"), "size")


def pagerank(
    sets: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    rounds_per_check: int = 5,
) -> DataFrame:
    """Stationary PageRank of the weighted co-mention graph, one row per tag with ``score``.

    Edge weight ``w(a, b)`` is the number of rows holding both tags. For a
    tag ``u`` with total weight ``W(u) = sum over its sets of rows * (k - 1)``,
    let ``x(u) = score(u) / W(u)``; a set's members then receive
    ``rows * (sum of x over the set - x(v))``, which equals the pairwise sum
    without listing pairs. Tags that never share a post (``W = 0``) spread
    their score evenly; they all hold the same score ``s0 = (1 - d) / (n - d *
    isolated)``, known in closed form.

    Links never leave a connected component, so at the fixed point a
    component ``C`` holds exactly ``|C| * s0 / (1 - d)`` of the score. Plain
    power iteration moves score between components at rate ``d`` only; here
    the scores of every component are rescaled to that mass at each check,
    which leaves only the faster mixing inside components. ``rounds_per_check``
    rounds run as one job (a round reads the previous scores once), then the
    scores are rescaled and checkpointed, and the loop stops when their L1
    change since the previous checkpoint is below ``tolerance``.
    """
    spark = sets.sparkSession
    checkpoint_root(spark)
    member = membership(sets)
    degree = member.groupBy("tag").agg(F.sum(F.col("rows") * (F.col("k") - 1)).alias("W")).checkpoint()
    counts = degree.agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("W") == 0, F.lit(1))).alias("iso")
    ).first()
    n, n_iso = counts["n"], counts["iso"]
    if n == 0:
        return degree.select("tag", F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n
    iso_score = (1.0 - damping) / (n - damping * n_iso)
    spread_iso = iso_score * n_iso / n
    if n_iso == n:
        return degree.select("tag", F.lit(iso_score).alias("score"))
    components = connected_components(sets).select(F.col("hashtag").alias("tag"), "component", "size")
    linked = (
        member.where(F.col("k") > 1)
        .join(degree.where(F.col("W") > 0), "tag")
        .repartition("set_id")
        .checkpoint()
    )
    mass = F.col("size") * F.lit(iso_score / (1.0 - damping))
    # Start from each component's exact mass, shared in proportion to weighted degree.
    start = degree.where(F.col("W") > 0).join(components, "tag")

    def share_mass(rows: DataFrame, column: str) -> DataFrame:
        """Scores in proportion to ``column`` that add up to each component's mass."""
        sums = rows.groupBy("component").agg(F.sum(column).alias("_sum"))
        return rows.join(sums, "component").select("tag", "W", (mass * F.col(column) / F.col("_sum")).alias("score"))

    scores = share_mass(start, "W").checkpoint()
    in_set = Window.partitionBy("set_id")
    while True:
        current = scores
        for _ in range(rounds_per_check):
            current = pagerank_round(current, linked, in_set, base, damping, spread_iso)
        rescaled = share_mass(current.join(components, "tag").checkpoint(), "score")
        previous = scores.select("tag", F.col("score").alias("_before"))
        scores = rescaled.checkpoint()
        # The change over the last ``rounds_per_check`` rounds bounds the change of the last
        # round from above, so stopping on it is at least as strict.
        delta = scores.join(previous, "tag").agg(F.sum(F.abs(F.col("score") - F.col("_before")))).first()[0] or 0.0
        if delta < tolerance:
            break
    isolated = degree.where(F.col("W") == 0).select("tag", F.lit(iso_score).alias("score"))
    return scores.select("tag", "score").unionByName(isolated)


def pagerank_round(
    scores: DataFrame, linked: DataFrame, in_set: Window, base: float, damping: float, spread_iso: float
) -> DataFrame:
    """One PageRank round for the tags with links.

    Every linked tag has a row in ``linked`` (which carries its ``W``), so the
    new scores come from the aggregation alone and ``scores`` is read once;
    chained rounds then grow the plan linearly.
    """
    x = linked.join(scores.select("tag", "score"), "tag").withColumn("x", F.col("score") / F.col("W"))
    with_sum = x.withColumn("T", F.sum("x").over(in_set))
    contrib = with_sum.groupBy("tag", "W").agg(F.sum(F.col("rows") * (F.col("T") - F.col("x"))).alias("c"))
    return contrib.select("tag", "W", (F.lit(base) + F.lit(damping) * (F.col("c") + F.lit(spread_iso))).alias("score"))
