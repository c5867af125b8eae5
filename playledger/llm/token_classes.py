"""Cluster subwords into the classes that the attention network predicts.

The network cannot distinguish tokens within a class, so each class should hold tokens that occur in
similar contexts (Brown et al., "Class-Based n-gram Models of Natural Language", 1992). Context
counts are aggregated from all word counts into a table whose size depends only on the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from playledger.llm.word_batches import SubwordEncoder

# Neighbours are bucketed by their id modulo this prime.
NEIGHBOUR_BUCKETS = 127
_KMEANS_ITERATIONS = 20


def count_neighbours(
    subwords: SubwordEncoder, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Build a flattened subword-by-neighbour-bucket count matrix from `word` and `count` rows.

    The neighbour is the previous subword, or the next one for the first subword of a word. A
    single-subword word is its own neighbour, so each subword's row sums to its total count.
    """
    counts = np.zeros(subwords.size * NEIGHBOUR_BUCKETS)
    for batch in batches:
        ids, offsets = subwords.of_words(batch["word"].cast(pa.string()))
        word_starts = offsets[:-1]
        lengths = np.diff(offsets)
        neighbours = np.roll(ids, 1)
        neighbours[word_starts] = ids[word_starts + (lengths > 1)]
        flat_indices = (
            ids.astype(np.intp) * NEIGHBOUR_BUCKETS + neighbours % NEIGHBOUR_BUCKETS
        )
        np.add.at(
            counts,
            flat_indices,
            np.repeat(batch["count"].to_numpy().astype(float), lengths),
        )
    return counts


def assign_classes(
    neighbour_counts: np.ndarray, is_word_start: np.ndarray, classes: int
) -> np.ndarray:
    """Return a class id for each row. Word-initial subwords get the lower half of the ids."""
    if classes < 2:
        raise ValueError("there must be two classes or more")
    num_start_classes = classes // 2
    class_ids = np.empty(len(neighbour_counts), np.intp)
    class_ids[is_word_start] = _kl_kmeans(
        neighbour_counts[is_word_start], num_start_classes
    )
    class_ids[~is_word_start] = num_start_classes + _kl_kmeans(
        neighbour_counts[~is_word_start], classes - num_start_classes
    )
    return class_ids


def _kl_kmeans(rows: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster count vectors with k-means under the Kullback-Leibler divergence.

    Centroids are seeded from the rows with the largest totals. All-zero rows are assigned to the
    last cluster.
    """
    totals = rows.sum(axis=1)
    nonzero_indices = np.argsort(-totals, kind="stable")[: np.count_nonzero(totals)]
    counts = rows[nonzero_indices]
    membership = np.eye(num_clusters, len(nonzero_indices))
    labels = np.full(len(rows), num_clusters - 1)
    for _ in range(_KMEANS_ITERATIONS):
        centroids = membership @ counts + 1
        centroids /= centroids.sum(axis=1, keepdims=True)
        labels[nonzero_indices] = (counts @ np.log(centroids).T).argmax(axis=1)
        membership = np.eye(num_clusters)[:, labels[nonzero_indices]]
    return labels
