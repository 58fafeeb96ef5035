"""Allowing or blocking URLs by rules, and by how they read where no rule fits.

Two character models are fitted, one on the URLs that rules allow and one on
those they block. Each is a Markov model that backs off from four characters of
context to none (Witten-Bell smoothing). A URL without a rule is judged by the
mean difference of the log-likelihoods of its characters, against a threshold
set on URLs held out from the fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.tables import stored

CONTEXT = 4
#: Host and start of the path, as one string, with the verdict. The longest rule that fits wins.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL, both empty for a null or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, UPPER.lower()), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a parent domain and the start of the path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _windows(urls: DataFrame) -> DataFrame:
    """One row per character of ``url``: the character with the four before it, padded at the start."""
    padded = F.concat(F.lit("\x02" * CONTEXT), "url", F.lit("\x03"))
    places = F.sequence(F.lit(1), F.length("url") + 1)
    return urls.withColumn("gram", F.explode(F.transform(places, lambda i: F.substr(padded, i, F.lit(CONTEXT + 1)))))


def fit(labelled: DataFrame) -> DataFrame:
    """Log-likelihood ratios from ``labelled(url, allowed)``.

    One row per context length (-1 to 4) and ``gram``: the difference ``ratio``
    for its last character after the rest of it. A gram that was never seen is
    scored by the longest end of it that was, see ``score``.
    """
    counts = _windows(labelled).groupBy("gram").agg(
        F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")
    )
    counts = stored(counts, "url-grams")
    letters = counts.select(F.right("gram", F.lit(1))).distinct().count() + 1
    model = None
    for length in range(CONTEXT + 1):
        grams = counts.groupBy(F.right("gram", F.lit(length + 1)).alias("gram")).agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad")
        )
        context = F.left("gram", F.lit(length))
        sums = grams.groupBy(context.alias("context")).agg(
            *(F.sum(x).alias(f"{x}_n") for x in ("good", "bad")),
            *(F.count_if(F.col(x) > 0).alias(f"{x}_kinds") for x in ("good", "bad")),
        )
        level = grams.withColumn("context", context).join(sums, "context")
        if model is None:
            level = level.withColumns({"good_p": F.lit(1 / letters), "bad_p": F.lit(1 / letters)})
        else:
            shorter = model.where(F.col("length") == length - 1).select(F.col("gram").alias("end"), "good_p", "bad_p")
            level = level.withColumn("end", F.right("gram", F.lit(length))).join(shorter, "end")

        def smoothed(x: str) -> Column:
            n, kinds = F.col(f"{x}_n"), F.col(f"{x}_kinds")
            return F.when(n == 0, F.col(f"{x}_p")).otherwise((F.col(x) + kinds * F.col(f"{x}_p")) / (n + kinds))

        level = level.select(
            F.lit(length).alias("length"), "gram", smoothed("good").alias("good_p"), smoothed("bad").alias("bad_p")
        )
        model = stored(level if model is None else model.unionByName(level), "url-model")
    return model.select("length", "gram", F.log(F.col("good_p") / F.col("bad_p")).alias("ratio"))


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score`` to the rows of ``urls(id, url)``: the mean ratio over the characters of ``url``.

    Above 0 the URL reads more like allowed ones. Each character counts with
    the longest context the model knows, and 0 where it knows none.
    """
    grams = stored(_windows(urls).groupBy("id", "gram").count(), "url-windows")
    kinds = grams.select("gram").distinct()
    ends = kinds.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(CONTEXT)))).select(
        F.col("gram").alias("whole"), "length", F.right("gram", F.col("length") + 1).alias("gram")
    )
    ratios = ends.join(model, ["length", "gram"]).groupBy("whole").agg(F.max_by("ratio", "length").alias("ratio"))
    scored = grams.join(ratios, F.col("gram") == F.col("whole"), "left").groupBy("id").agg(
        (F.sum(F.col("count") * F.coalesce("ratio", F.lit(0.0))) / F.sum("count")).alias("score")
    )
    return urls.join(scored, "id", "left")


def threshold(scored: DataFrame) -> float:
    """The score from which to allow, with the best balanced accuracy on ``scored(allowed, score)``.

    Scores are compared in steps of 0.01, and the threshold lies halfway to the
    next lower score found; without URLs of both kinds it is 0.
    """
    step = F.greatest(F.least(F.round(F.col("score") * 100), F.lit(1000)), F.lit(-1000)).alias("step")
    steps = scored.where("score IS NOT NULL").groupBy(step).agg(
        F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")
    )
    up, every = Window.orderBy("step").rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    shares = [F.try_divide(F.sum(x).over(up), F.sum(x).over(every)) for x in ("good", "bad")]
    below = F.coalesce(F.lag("step").over(Window.orderBy("step")), F.col("step") - 1).alias("below")
    best = steps.select("step", below, (shares[0] - shares[1]).alias("gain")).where("gain IS NOT NULL")
    row = best.orderBy(F.desc("gain"), F.abs("step")).first()
    return (row["step"] + row["below"]) / 200 if row else 0.0


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Give every URL a verdict, ``allow`` or ``block``.

    Takes ``page_id`` and ``url``; returns ``page_id``, ``host``, ``path``,
    ``rule`` (null where none fits), ``verdict`` and ``score`` (null where a
    rule decides). A URL without a host, such as a null one, is blocked. Every
    fifth distinct URL that a rule decides is held out to set the threshold.
    """
    rules = RULES if rules is None else rules
    host, path = split_url(F.col("url"))
    parted = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", matching_rule(F.col("host"), F.col("path"), rules).alias("rule")
    )
    allowed = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "allow"])
    # Pages that share host and path are scored once.
    url = F.concat("host", "path")
    parted = stored(parted.select("*", url.alias("url"), allowed.alias("allowed")), "urls")
    distinct = parted.where("host <> ''").select("url", "allowed").distinct()
    distinct = distinct.withColumn("id", F.xxhash64("url"))
    held_out = F.pmod("id", F.lit(5)) == 0
    model = fit(distinct.where(F.col("allowed").isNotNull() & ~held_out).select("url", "allowed"))
    scored = stored(score(distinct.where(F.col("allowed").isNull() | held_out), model), "url-scores")
    least = threshold(scored.where("allowed IS NOT NULL"))
    judged = parted.join(scored.where("allowed IS NULL").select("url", "score"), "url", "left")
    allow = F.coalesce("allowed", F.col("score") >= least, F.lit(False))
    return judged.select(
        "page_id", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"), "score"
    )
