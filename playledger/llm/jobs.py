"""Jobs that run the operators on a folder of tables: `documents`, `labels`, `benchmark`, `pages`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm import (
    byte_bpe,
    decontamination,
    licenses,
    lm_scoring,
    quality,
    sharding,
    simhash,
    url_filters,
)
from playledger.llm.rank_files import MULTILINGUAL_FILE, read_ranks
from playledger.llm.rule_ensemble import RuleEnsemble
from playledger.llm.tables import literal_table, read_documents, read_table
from playledger.llm.texts import utf8_bytes
from playledger.scratch import new_scratch_path

SHARDS = 16
# Site rules as (verdict, host, path).
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Number of folds for each model; one fold is held out from training.
LANGUAGE_MODEL_FOLDS = 7
QUALITY_FOLDS = 4
_HELD_OUT_FOLD = 2


def is_held_out(num_folds: int) -> Column:
    """Return whether a row is in the test fold, by CRC-32 of `doc_id` as a string. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        _HELD_OUT_FOLD
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_language_model(
    spark: SparkSession, folder: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a word-count and a self-attention model."""
    docs = read_documents(spark, folder)
    ranks = read_ranks(ranks_file, MULTILINGUAL_FILE)
    return lm_scoring.score_corpus(docs, is_held_out(LANGUAGE_MODEL_FOLDS), ranks)


def tokenize_documents(
    spark: SparkSession, folder: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    return tokenize_with_digests(read_documents(spark, folder), ranks_file).drop(
        "token_ids"
    )


def shard_documents(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the documents, write shards with equal row counts, and return each row's location.

    `law` names the invariant that the shards satisfy. `grown_shard`, the assignment after adding one
    more shard, is null because shuffling reassigns all rows.
    """
    docs = read_table(spark, folder, "documents")
    sharded_df = sharding.write_shards(
        docs, output or new_scratch_path(spark, "shards"), shards, seed
    )
    return sharded_df.select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels: `base_labels` from exact phrases, `labels` from templates too.

    `score` is 1 if a phrase matches, otherwise the highest containment of a matched template, or 0.
    """
    has_phrase = (F.size("phrases") > 0).cast("double")
    return licenses.scan_licenses(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        F.greatest(has_phrase, F.array_max("notices.containment")).alias("score"),
    )


def filter_urls(
    spark: SparkSession,
    folder: str,
    site_rules: Sequence[tuple[str, str, str]] = SITE_RULES,
) -> DataFrame:
    """Return each page's verdict and the site `rule` or blocklist `pattern` that determined it."""
    site_rules_df = literal_table(
        spark, site_rules, "verdict string, host string, path string"
    )
    rules_df = url_filters.compile_site_rules(site_rules_df).union(
        url_filters.default_blocklist_rules(spark)
    )
    pages_df = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filters.apply_url_rules(pages_df, rules_df).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("rule_kind") == "site", F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("rule_kind") == "pattern", F.col("rule")).alias("pattern"),
    )


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    scored_df = quality.score_documents(
        read_documents(spark, folder), train_quality_model(spark, folder)
    )
    held_out = is_held_out(QUALITY_FOLDS).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted")


def flag_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with the highest coverage."""
    benchmark_df = read_table(spark, folder, "benchmark")
    matches_df = decontamination.find_contamination(
        read_documents(spark, folder), benchmark_df
    )
    return decontamination.flag_contaminated(
        read_table(spark, folder, "documents"), matches_df
    )


def train_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the quality classifier on the folder's labelled documents, excluding the test fold."""
    train_labels_df = read_table(spark, folder, "labels").filter(
        ~is_held_out(QUALITY_FOLDS)
    )
    return quality.fit_classifier(read_documents(spark, folder), train_labels_df)


def tokenize_with_digests(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Return each row's packed BPE ids, with SHA-256 digests of the ids and the decoded bytes."""
    tokens = byte_bpe.round_trip("text", read_ranks(ranks_file)).alias("tokens")
    encoded_df = docs.select("doc_id", tokens).select("doc_id", "tokens.*")
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
