"""Train a causal self-attention language model on a corpus and score texts with it.

The corpus is encoded to subword ids once and materialized in shared storage. Training then visits
every token of every training text. It runs in a few phases, each on its own subset of the texts:
all tasks start from the same parameters and take optimizer steps on their partition, and Spark
averages the resulting parameters (McMahan et al., 2017). Only model-sized data is collected to the
driver, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.attention import (
    AttentionNetwork,
    NetworkConfig,
    ContextWindows,
    init_parameters,
)
from playledger.llm.texts import sanitize_utf8
from playledger.llm.token_classes import (
    NEIGHBOUR_BUCKETS,
    assign_classes,
    count_neighbours,
)
from playledger.llm.unigrams import (
    UNIGRAM_STATS_SCHEMA,
    count_words,
    compute_unigram_stats,
    with_base_scores,
)
from playledger.llm.word_batches import SubwordEncoder, split_words, unpack_subword_ids
from playledger.scratch import materialize

# (relative share of the texts, learning rate) for each training phase.
TRAINING_SCHEDULE = ((1, 0.03), (7, 0.008))
# Minimum context, in tokens, for the first token scored in a window.
WINDOW_OVERLAP = 4

_WINDOWS_PER_BATCH = 512
# Small partitions use smaller batches so that they still take roughly this many optimizer steps.
_MIN_STEPS = 100
_RMSPROP_DECAY = 0.98
# After roughly this many steps in a task, the learning rate decays as 1 / sqrt(steps).
_STEADY_STEPS = 100


@dataclass(frozen=True)
class LanguageModel:
    """Class-based language model: P(token | context) = P(class | context) * P(token | class).

    The network predicts the class, and P(token | class) is estimated from counts. The three lookup
    tables are indexed by subword id. The rarest subwords share the last embedding.
    """

    id_type: np.dtype
    shape: NetworkConfig
    embedding_of: np.ndarray
    class_of: np.ndarray
    log10_in_class: np.ndarray
    parameters: np.ndarray

    def log10_probabilities(self, packed_ids: pa.Array, overlap: int) -> np.ndarray:
        """Return the total log10 probability of each packed text, including its end token."""
        network = AttentionNetwork(self.shape, self.parameters)
        window_size = self.shape.window
        ids, offsets = unpack_subword_ids(packed_ids, self.id_type)
        totals = np.zeros(len(packed_ids))
        for context_len, windows in ContextWindows.over(
            offsets, window_size, overlap
        ).items():
            for batch in windows.batches(_WINDOWS_PER_BATCH):
                tokens = batch.tokens(ids, window_size)
                inputs, targets = self.examples(tokens)
                log_probs = self.log10_in_class.take(tokens[:, 1 + context_len :])
                log_probs += network.log10_probabilities(
                    inputs, targets[:, context_len:]
                )
                log_probs *= batch.inside(window_size)[:, context_len:]
                np.add.at(
                    totals, batch.text, log_probs @ np.ones(window_size - context_len)
                )
        return totals

    def examples(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the network's inputs and targets. A text's first input is the preceding end token."""
        return self.embedding_of.take(tokens[:, :-1]), self.class_of.take(tokens[:, 1:])


def score_corpus(
    docs: DataFrame,
    held_out: Column,
    ranks: Mapping[bytes, int],
    config: NetworkConfig = NetworkConfig(),
) -> DataFrame:
    """Train on the rows where `held_out` is false, then score the full text of every row.

    Returns `doc_id`, `held_out`, the word counts and `base_score` of the unigram model, and the
    attention model's log10 probability as `score`. Null text is treated as empty, so it has only
    an end token. Duplicate rows are counted and returned once per occurrence; other columns are
    ignored. Without training rows, all tokens are about equally likely.
    """
    encoder = SubwordEncoder(ranks)
    unigrams = count_words(docs.filter(~held_out))
    encoded_text = _unigram_stats_and_subword_ids(unigrams.frequent, encoder).alias(
        "reading"
    )
    encoded_docs = docs.select("doc_id", held_out.alias("held_out"), encoded_text)
    row_id = F.monotonically_increasing_id().alias("serial")
    corpus = materialize(encoded_docs.select(row_id, "doc_id", "held_out", "reading.*"))

    model = train(corpus.filter(~F.col("held_out")), unigrams.counts, encoder, config)
    scored = corpus.withColumn("score", log10_probability("subword_ids", model))
    return with_base_scores(scored, unigrams).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def subword_ids(text: Column | str, encoder: SubwordEncoder) -> Column:
    """Encode the full text as packed subword ids for the model. Null text is treated as empty."""

    @F.arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([encoder.pack(words) for words in split_words(texts)])

    return encode_texts(sanitize_utf8(text))


def train(
    corpus: DataFrame,
    word_counts: DataFrame,
    encoder: SubwordEncoder,
    config: NetworkConfig = NetworkConfig(),
    schedule: Sequence[tuple[int, float]] = TRAINING_SCHEDULE,
    seed: int = 0,
) -> LanguageModel:
    """Train on the `subword_ids` of every `doc_id` in `corpus`, given its `word_counts`.

    The result depends slightly on how the rows are partitioned.
    """
    num_cells = encoder.size * NEIGHBOUR_BUCKETS
    neighbour_counts = _sum_partition_vectors(
        word_counts, partial(count_neighbours, encoder), num_cells
    )
    model = _init_model(
        encoder, neighbour_counts.reshape(encoder.size, -1), config, seed
    )

    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id"),
        F.lit(sum(num_buckets for num_buckets, _ in schedule)),
    )
    first_bucket = 0
    for num_buckets, rate in schedule:
        texts = corpus.filter(
            bucket.between(first_bucket, first_bucket + num_buckets - 1)
        ).select("subword_ids")
        sums = _sum_partition_vectors(
            texts,
            partial(_train_partition, model, rate, seed),
            len(model.parameters) + 1,
        )
        if sums[-1]:
            model = replace(model, parameters=sums[:-1] / sums[-1])
        first_bucket += num_buckets
    return model


def log10_probability(
    ids: Column | str, model: LanguageModel, overlap: int = WINDOW_OVERLAP
) -> Column:
    """Return the model's log10 probability of a full text encoded with `subword_ids`."""
    if not 0 <= overlap < model.shape.window:
        raise ValueError("the overlap must be shorter than the window")

    @F.arrow_udf("double")
    def score_texts(packed_ids: pa.Array) -> pa.Array:
        return pa.array(model.log10_probabilities(packed_ids, overlap))

    return score_texts(ids)


def _unigram_stats_and_subword_ids(
    frequent: pa.Table, encoder: SubwordEncoder
) -> Column:
    """Compute the unigram statistics and `subword_ids` of `text`, splitting it into words once."""

    @F.arrow_udf(f"{UNIGRAM_STATS_SCHEMA}, subword_ids binary")
    def encode_with_stats(texts: pa.Array) -> pa.Array:
        chunks = (
            compute_unigram_stats(words, frequent).append_column(
                "subword_ids", encoder.pack(words)
            )
            for words in split_words(texts)
        )
        return pa.concat_arrays([chunk.to_struct_array() for chunk in chunks])

    return encode_with_stats(sanitize_utf8("text"))


def _init_model(
    encoder: SubwordEncoder,
    neighbour_counts: np.ndarray,
    config: NetworkConfig,
    seed: int,
) -> LanguageModel:
    """Assign token classes and initialize an untrained model from subword frequencies."""
    smoothed_counts = neighbour_counts.sum(axis=1) + 0.01
    token_probs = smoothed_counts / smoothed_counts.sum()
    class_of = assign_classes(neighbour_counts, encoder.opens_word, config.classes)
    class_probs = np.bincount(class_of, token_probs, config.classes)
    frequency_rank = np.argsort(np.argsort(-token_probs, kind="stable"))
    return LanguageModel(
        encoder.id_type,
        config,
        embedding_of=np.minimum(frequency_rank, config.embeddings - 1),
        class_of=class_of,
        log10_in_class=np.log10(token_probs / class_probs[class_of]),
        parameters=init_parameters(config, class_probs, seed),
    )


def _train_partition(
    model: LanguageModel, rate: float, seed: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Run RMSProp on a partition. Return the parameters weighted by token count, then the count."""
    network = AttentionNetwork(model.shape, model.parameters)
    rng = np.random.default_rng(seed)
    window_size = model.shape.window
    squared_grads = np.zeros_like(network.parameters)
    steps = 0
    num_tokens = 0
    for batch in batches:
        ids, offsets = unpack_subword_ids(batch["subword_ids"], model.id_type)
        (windows,) = ContextWindows.over(offsets, window_size, overlap=0).values()
        windows = windows.pick(rng.permutation(len(windows.text)))
        for minibatch in windows.batches(
            min(_WINDOWS_PER_BATCH, len(windows.text) // _MIN_STEPS + 4)
        ):
            inputs, targets = model.examples(minibatch.tokens(ids, window_size))
            gradient = network.gradient(inputs, targets, minibatch.inside(window_size))
            steps += 1
            # The epsilon also keeps the squared gradients of unused embeddings from becoming denormal.
            squared_grads *= _RMSPROP_DECAY
            squared_grads += gradient * gradient + 1e-10
            bias_correction = (1 - _RMSPROP_DECAY**steps) / (1 - _RMSPROP_DECAY)
            gradient *= rate * (bias_correction / (1 + steps / _STEADY_STEPS)) ** 0.5
            network.parameters -= gradient / np.sqrt(squared_grads)
        num_tokens += len(ids)
    return np.append(network.parameters.astype(np.float64), 1) * num_tokens


def _sum_partition_vectors(
    rows: DataFrame, partition_fn: partial, size: int
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the resulting vectors with a shuffle."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    entries = rows.mapInArrow(emit_nonzero_entries, "place long, value double")
    sums = entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)
