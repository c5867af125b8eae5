"""A corpus-level unigram model with add-one smoothing.

Word counts stay in a DataFrame. Scoring looks up a bounded set of the most frequent words map-side
and joins only the remaining rare words against the counts, which avoids hot keys in the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.texts import sanitize_utf8
from playledger.llm.word_batches import WordBatch, split_words
from playledger.scratch import materialize

# These limits on word count and word size cap the lookup table sent to each task at 20 MB.
MAX_FREQUENT_WORDS = 2**18
_MAX_FREQUENT_WORD_BYTES = 64

UNIGRAM_STATS_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare_words array<string>"
)


@dataclass(frozen=True)
class UnigramModel:
    """The `word` and `count` table, corpus totals, and a lookup table of frequent words."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    frequent: pa.Table


def count_words(
    docs: DataFrame, frequent_words: int = MAX_FREQUENT_WORDS
) -> UnigramModel:
    """Count the `split_words` tokens across all documents, treating null text as empty."""
    partial_counts = docs.select(sanitize_utf8("text")).mapInArrow(
        _count_words_in_batches, "word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    # A log-scale histogram of at most 512 buckets gives the frequency cutoff without a global sort.
    bucket = F.floor(F.log2("count") * 8)
    histogram = counts.groupBy(bucket.alias("level")).agg(
        F.count("*").alias("words"), F.sum("count").alias("tokens")
    )
    histogram = sorted(histogram.collect(), reverse=True)
    running_totals = zip(histogram, accumulate(row.words for row in histogram))
    cutoff_bucket = next(
        (row.level for row, num_words in running_totals if num_words > frequent_words),
        -1,
    )
    frequent_counts = counts.filter(
        (bucket > cutoff_bucket) & (F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    )
    return UnigramModel(
        counts,
        tokens=sum(row.tokens for row in histogram),
        distinct_tokens=sum(row.words for row in histogram),
        frequent=frequent_counts.toArrow().combine_chunks(),
    )


def compute_unigram_stats(
    word_batch: WordBatch, frequent_counts: pa.Table
) -> pa.RecordBatch:
    """Return one `UNIGRAM_STATS_SCHEMA` row per text.

    Each row holds the partial score from the text's frequent tokens and lists the remaining tokens.
    """
    lookup_indices = pc.index_in(word_batch.distinct, value_set=frequent_counts["word"])
    counts = frequent_counts["count"].take(lookup_indices).fill_null(0).to_numpy()
    log_counts = np.log10(counts + 1)[word_batch.places]
    rare_indices = np.flatnonzero(log_counts == 0)
    rare_offsets = np.searchsorted(rare_indices, word_batch.borders).astype(np.int32)
    n_tokens = np.diff(word_batch.borders).astype(np.int64)
    return pa.record_batch(
        {
            "n_tokens": n_tokens,
            "n_known": n_tokens - np.diff(rare_offsets),
            "log_counts": np.add.reduceat(log_counts, word_batch.borders[:-1]),
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets, word_batch.distinct.take(word_batch.places[rare_indices])
            ),
        }
    )


def with_base_scores(unigram_stats: DataFrame, model: UnigramModel) -> DataFrame:
    """Add `base_score` and update `n_known` to include rare words.

    Input rows need the `UNIGRAM_STATS_SCHEMA` columns and a unique `serial`. The score is the sum
    of log10((c + 1) / (N + V + 1)) over the text's tokens, where c is the token's count in the
    model, N is the total token count and V is the vocabulary size. Known tokens have c > 0.
    """
    rare_stats = (
        unigram_stats.select("serial", F.explode("rare_words").alias("word"))
        .join(model.counts, "word")
        .groupBy("serial")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log"),
        )
    )
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    score = (
        F.col("log_counts") + F.zeroifnull("rare_log") - F.col("n_tokens") * log_total
    )
    return unigram_stats.join(rare_stats, "serial", "left").withColumns(
        {"n_known": F.col("n_known") + F.zeroifnull("rare_known"), "base_score": score}
    )


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for word_batch in split_words(batch.column(0)):
            yield pa.record_batch(
                {"word": word_batch.distinct, "count": np.bincount(word_batch.places)}
            )
