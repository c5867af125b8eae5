"""Tests for subword neighbour counts and class assignment."""

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm.token_classes import assign_classes, count_neighbours
from playledger.llm.word_batches import END_TOKEN, SubwordEncoder


def test_neighbour_counts_sum_to_subword_counts(ranks):
    encoder = SubwordEncoder(ranks)
    word_counts = {"the": 7, "theatergoers": 3, END_TOKEN: 2, "東京": 2**33}
    expected = np.zeros(encoder.size)
    for word, count in word_counts.items():
        np.add.at(expected, encoder.of_words(pa.array([word]))[0], 2 * count)
    batch = pa.record_batch({"word": [*word_counts], "count": [*word_counts.values()]})
    neighbour_counts = count_neighbours(encoder, iter([batch, batch])).reshape(
        encoder.size, -1
    )
    assert (neighbour_counts.sum(axis=1) == expected).all()


def test_clusters_subwords_by_context_not_frequency():
    neighbour_counts = np.array(
        [[900, 0, 9], [0, 800, 9], [9, 0, 0], [0, 8, 0], [900, 0, 9]], float
    )
    is_word_start = np.array([False, False, False, False, True])
    assert assign_classes(neighbour_counts, is_word_start, classes=3).tolist() == [
        1,
        2,
        1,
        2,
        0,
    ]


def test_assigns_unseen_subwords_by_word_start_flag():
    neighbour_counts = np.zeros((3, 5))
    is_word_start = np.array([True, False, False])
    assert assign_classes(neighbour_counts, is_word_start, classes=2).tolist() == [
        0,
        1,
        1,
    ]
    with pytest.raises(ValueError, match="two classes"):
        assign_classes(neighbour_counts, is_word_start, classes=1)
