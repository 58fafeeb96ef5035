"""The operators applied to the tables in a folder: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (
    backoff_model,
    exact_dedup,
    lexical_search,
    line_dedup,
    merkle,
    mixing,
    near_dedup,
    packing,
    quality_rules,
    resharding,
    surrogates,
    token_store,
    url_filter,
)
from tagpulse.llm.tables import documents
from tagpulse.llm.tokenizing import tokenizer_path

SHARDS = 40
#: Stands for the secret of a deployment, which belongs in its configuration.
SURROGATE_KEY = "example key"


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the later copies of passages of 50 words or more."""
    return line_dedup.drop_repeated_lines(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality figures and whether it passes all rules."""
    return quality_rules.judge(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents with small sources repeated up to twice."""
    return mixing.mix_sources(documents(spark, folder).select("doc_id", "source", "text")).drop("text")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, matching rule and verdict."""
    return url_filter.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents moved from their present files to 40 shards with equal row counts."""
    return resharding.reshard_files(spark, f"{folder}/documents.parquet", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_dedup.near_duplicates(documents(spark, folder))


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the stored stream of token ids."""
    tokens = token_store.write_tokens(documents(spark, folder), tokenizer_path("word_bpe_49k.json"))
    return token_store.token_index(tokens)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    return exact_dedup.equal_texts(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack(packing.pieces(documents(spark, folder), tokenizer_path("byte_bpe_50k.json")))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced by invented values."""
    return surrogates.replace_personal_data(documents(spark, folder), SURROGATE_KEY)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof that it belongs to the dataset, checked on rows of which some were tampered with.

    Where 7 divides the checksum of the id, the check reads ``n_chars`` one too large.
    """
    docs = documents(spark, folder)
    fields = {c: merkle.field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    changed = merkle.field(F.col("n_chars").cast("decimal(20,0)") + 1)
    is_changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select(
        "doc_id",
        F.col("lang").alias("group"),
        merkle.digest(*fields.values()).alias("leaf"),
        F.when(is_changed, merkle.digest(*(fields | {"n_chars": changed}).values())).alias("changed_leaf"),
    )
    folded = merkle.fold(F.coalesce("changed_leaf", "leaf"), F.col("path"))
    siblings = F.array_join(F.transform("path", lambda side: F.concat(side["before"], side["after"])), "")
    return merkle.manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find what leaked into the corpus."""
    return lexical_search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return backoff_model.score_texts(documents(spark, folder), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
