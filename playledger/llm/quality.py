"""Document quality classifier: a sparse rule ensemble over text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.rule_ensemble import RuleEnsemble, fit_rules
from playledger.llm.text_statistics import TextStatistics, text_statistics
from playledger.scratch import materialize

QUALITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> RuleEnsemble:
    """Fit a binary `quality` classifier on the texts of at most `max_rows` labelled documents.

    The sample consists of the labelled ids with the lowest seeded hashes, so it does not depend on
    partitioning. Labels are deduplicated, and dropped if they are neither 0 nor 1 or have no
    matching document. If no document is labelled 0, the classifier accepts every text.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    valid_labels = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    )
    # Downsample to about twice `max_rows` first, so that few rows are shuffled for the limit.
    fraction = min(1.0, (2 * max_rows + 100) / max(valid_labels.count(), 1))
    downsampled = valid_labels.filter(
        sample_key.cast("double") <= (2 * fraction - 1) * 2.0**63
    )
    sample = downsampled.orderBy(sample_key, "quality").limit(max_rows)

    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features_df = examples.select(
        sample_key.alias("lot"), "quality", text_statistics("text").alias("values")
    )
    table = features_df.orderBy(features_df.columns).limit(max_rows).toArrow().flatten()
    values = np.column_stack(
        [table[f"values.{name}"].to_numpy() for name in TextStatistics._fields]
    )
    return fit_rules(
        values, table["quality"].to_numpy(), TextStatistics._fields, seed=seed
    )


def quality_score(text: Column | str, model: RuleEnsemble) -> Column:
    """Return the probability that the full text has quality 1. Null text is treated as empty."""
    return model.probability(text_statistics(text))


def score_documents(
    docs: DataFrame, model: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `score` and `predicted` label (1 if `score` >= `threshold`).

    Duplicate rows are preserved, and other columns are ignored.
    """
    scored = docs.select("doc_id", quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores at least `threshold`, preserving all columns."""
    return docs.filter(quality_score("text", model) >= threshold)
