"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate, tokenize.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the `documents`, `labels` and `benchmark` tables. All stages but the last preserve the input
columns. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.llm import decontamination, jobs, quality, simhash
from playledger.llm.tables import read_table, spread
from playledger.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table."""
    return quality.drop_low_quality(
        spread(docs), jobs.train_quality_model(spark, sf_dir)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each connected component."""
    return simhash.drop_near_duplicates(spread(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    matches_df = decontamination.find_contamination(
        spread(docs), read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches_df)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE token ids, with digests for round-trip verification."""
    return jobs.tokenize_with_digests(spread(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
