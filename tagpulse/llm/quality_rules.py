"""Rejecting poor texts with rules that run in the order that saves most work.

A document goes as soon as one rule rejects it, so the order of the rules sets
the cost and never the verdict. Each rule is timed on a small sample, and the
rules run by rejections per second of work.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import let, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

#: A rule gets the text (never null) and its words, and is true where it rejects.
Rule = Callable[[Column, Column], Column]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.filter(F.split(text, WHITE_SPACE), lambda word: word != "")


def word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first occurrence included."""

    def covered(windows: Column) -> Column:
        at = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("w"), i.alias("i"))))

        def repeats(sorted_: Column) -> Column:
            def same(x: Column, i: Column) -> Column:
                before, after = F.get(sorted_, i - 1)["w"], F.get(sorted_, i + 1)["w"]
                return F.coalesce(x["w"] == before, F.lit(False)) | F.coalesce(x["w"] == after, F.lit(False))

            return F.sort_array(F.transform(F.filter(sorted_, same), lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        total = F.aggregate(
            let(at, repeats),
            start,
            lambda seen, i: F.struct(
                (i + 3).alias("end"), (seen["n"] + i + 3 - F.greatest(seen["end"], i)).alias("n")
            ),
        )["n"]
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(total)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(let(windows, covered))


RULES: dict[str, Rule] = {
    "too_short": lambda text, words: F.size(words) < 50,
    "repetitive": lambda text, words: 100 * repeated_words(words) > 50 * F.size(words),
    "symbols": lambda text, words: 10 * symbol_count(text) > F.size(words),
    "word_length": lambda text, words: ~word_chars(text).between(2 * F.size(words), 12 * F.size(words)),
    "duplicate_lines": lambda text, words: 2 * duplicate_lines(text) > F.size(F.split(text, "\n")),
}


def _verdict(text: Column, rules: list[Rule]) -> Column:
    """True where no rule rejects; a rule is evaluated only where those before it pass."""

    def cascade(words: Column) -> Column:
        passed = F.lit(True)
        for rule in reversed(rules):
            passed = F.when(rule(text, words), F.lit(False)).otherwise(passed)
        return passed

    return let(words_of(text), cascade)


def order_rules(docs: DataFrame, rules: dict[str, Rule] | None = None, sample_rows: int = 1000) -> list[str]:
    """Names of the rules by rejections per second on ``sample_rows`` texts, best first."""
    rules = RULES if rules is None else rules
    text = F.coalesce("text", F.lit(""))
    sample = stored(docs.select(text.alias("text")).limit(sample_rows), "rule-sample")

    def run(verdict: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.select(F.count_if(~verdict)).first()[0]
        return time.perf_counter() - began, rejected

    base = min(run(_verdict(text, []))[0] for _ in range(2))
    gains = {}
    for name, rule in rules.items():
        seconds, rejected = run(_verdict(text, [rule]))
        gains[name] = rejected / max(seconds - base, 1e-3)
    return sorted(rules, key=lambda name: -gains[name])


def keep_good(docs: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """The rows whose ``text`` no rule rejects, all columns as they were.

    A null or empty text has no words and is rejected as too short.
    """
    rules = RULES if rules is None else rules
    order = [rules[name] for name in order_rules(docs, rules)]
    return docs.where(_verdict(F.coalesce("text", F.lit("")), order))


def judge(docs: DataFrame) -> DataFrame:
    """Every document with the figures behind its verdict.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or
    repetitive) and ``kept`` (no rule rejects it). Rules already settled by
    the figures are not run again.
    """
    text = F.coalesce("text", F.lit(""))
    rest = {name: rule for name, rule in RULES.items() if name not in ("too_short", "repetitive")}
    order = [rest[name] for name in order_rules(docs, rest)]

    def figures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            word_chars(text).alias("word_chars"),
            symbol_count(text).alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def with_verdict(x: Column) -> Column:
        failed = (x["n_words"] < 50) | (100 * x["n_repeat_words"] > 50 * x["n_words"])
        return F.struct(x.alias("x"), failed.alias("failed"), (~failed & _verdict(text, order)).alias("kept"))

    judged = docs.select("doc_id", let(let(words_of(text), figures), with_verdict).alias("judged"))
    return judged.select(
        "doc_id", "judged.x.*", F.col("judged.failed").alias("base_failed"), F.col("judged.kept").alias("kept")
    )
