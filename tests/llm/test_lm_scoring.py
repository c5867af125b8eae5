"""Tests for unigram baseline scores and the attention model's invariants and held-out fit."""

import math
import re
import zlib
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import attention, jobs, lm_scoring, unigrams, word_batches
from playledger.llm.attention import AttentionNetwork, NetworkConfig, ContextWindows
from playledger.llm.tables import read_table
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

TINY_SHAPE = NetworkConfig(window=6, width=4, classes=5, embeddings=7)


def tokenize(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def reference_base_scores(docs):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        token
        for doc_id, text in docs
        if not is_held_out(doc_id)
        for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), np.count_nonzero(
            token_counts
        ), total, score


def assert_base_scores(scored_rows, docs):
    def sort_key(row):
        return row[0] is None, row[0], row[2], row[5]

    for row, expected in zip(
        sorted(scored_rows, key=sort_key),
        sorted(reference_base_scores(docs), key=sort_key),
        strict=True,
    ):
        assert row[:5] == expected[:5]
        assert row[5] == pytest.approx(expected[5], rel=1e-9, abs=1e-9)
        assert -math.inf < row[6] < 0


def make_random_network(config=TINY_SHAPE):
    num_params = len(attention.init_parameters(config, np.ones(config.classes), seed=0))
    return AttentionNetwork(config, np.random.default_rng(1).normal(0, 0.5, num_params))


def train_model(docs_df, subwords, **options):
    corpus_df = docs_df.withColumn(
        "subword_ids", lm_scoring.subword_ids("text", subwords)
    )
    return lm_scoring.train(
        corpus_df, unigrams.count_words(docs_df).counts, subwords, **options
    )


def pack_texts(subwords, texts):
    chunks = word_batches.split_words(pa.array(texts))
    return pa.concat_arrays([subwords.pack(words) for words in chunks])


@pytest.fixture(scope="module")
def subwords(ranks):
    return word_batches.SubwordEncoder(ranks)


@pytest.fixture(scope="module")
def sample(spark, subwords):
    """Return a model trained on the sample's training split, and the held-out texts."""
    docs_df = read_table(spark, data_dir("sf0.01"), "documents").repartition(4)
    model = train_model(docs_df.filter(~jobs.is_held_out(7)), subwords)
    return model, [
        text
        for text, in collect_sorted_rows(docs_df.filter(jobs.is_held_out(7)), "text")
    ]


def test_sample_unigram_scores_match_reference(spark):
    input_dir = data_dir("sf0.001")
    docs = collect_sorted_rows(
        read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    assert_base_scores(
        collect_sorted_rows(jobs.score_language_model(spark, input_dir)), docs
    )


@pytest.mark.parametrize(
    "docs",
    [EDGE_CASE_DOCUMENTS, [], [(1, "only held out")]],
    ids=["odd", "none", "unseen"],
)
def test_scores_edge_case_and_empty_inputs(spark, ranks, docs):
    scored_df = lm_scoring.score_corpus(
        with_conflicting_columns(make_df(spark, docs)), jobs.is_held_out(7), ranks
    )
    assert_base_scores(collect_sorted_rows(scored_df), docs)


@pytest.mark.parametrize("bound", [0, 30])
def test_infrequent_word_join_gives_exact_scores(spark, ranks, monkeypatch, bound):
    docs = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(20)]
    monkeypatch.setattr(
        lm_scoring, "count_words", partial(unigrams.count_words, frequent_words=bound)
    )
    assert len(lm_scoring.count_words(make_df(spark, docs)).frequent) <= bound
    scored_df = lm_scoring.score_corpus(
        make_df(spark, docs), jobs.is_held_out(7), ranks
    )
    assert_base_scores(collect_sorted_rows(scored_df), docs)


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_windows_score_each_token_once_with_context(overlap):
    offsets = np.cumsum([0, *range(1, 30)])
    scored_positions = []
    for context_length, windows in ContextWindows.over(offsets, 6, overlap).items():
        positions = windows.tokens(np.arange(1000), 6)[:, 1 + context_length :]
        scored_positions += positions[windows.inside(6)[:, context_length:]].tolist()
        assert (windows.start >= offsets[windows.text]).all()
        assert (
            context_length == overlap or (windows.start == offsets[windows.text]).all()
        )
    assert sorted(scored_positions) == list(range(offsets[-1]))


def test_network_is_causal_and_probabilities_sum_to_one():
    network = make_random_network()
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 0, 5, 6]])
    log_probs = np.array(
        [network.log10_probabilities(inputs, np.full((2, 6), c)) for c in range(5)]
    )
    assert np.allclose((10**log_probs).sum(axis=0), 1)
    assert np.allclose(log_probs[:, 0, :3], log_probs[:, 1, :3])
    assert not np.allclose(log_probs[:, 0, 5], log_probs[:, 1, 5])
    assert np.allclose(
        network.log10_probabilities(inputs, np.full((2, 4), 1)), log_probs[1, :, 2:]
    )


def test_gradient_matches_finite_differences(monkeypatch):
    monkeypatch.setattr(attention, "exponential", np.exp)
    network = make_random_network()
    rng = np.random.default_rng(2)
    inputs = rng.integers(7, size=(3, 6))
    targets = rng.integers(5, size=(3, 6))
    loss_mask = rng.random((3, 6)) < 0.8

    def loss(delta):
        log_probs = AttentionNetwork(
            TINY_SHAPE, network.parameters + delta
        ).log10_probabilities(inputs, targets)
        return -log_probs[loss_mask].mean(dtype=float) * math.log(10)

    numerical_grad = [
        (loss(delta) - loss(-delta)) / 0.02
        for delta in 0.01 * np.eye(len(network.parameters))
    ]
    assert np.allclose(
        network.gradient(inputs, targets, loss_mask), numerical_grad, atol=2e-4
    )


def test_fast_exponential_is_within_tolerance():
    logits = np.linspace(-25, 25, 10_001, dtype=np.float32)
    assert np.allclose(
        attention.exponential(logits.copy()), np.exp(logits), rtol=0.065, atol=0
    )


def test_scores_are_independent_of_batching(sample, subwords, monkeypatch):
    model, texts = sample
    texts = ["", *texts[:20], ""]
    batch_scores = model.log10_probabilities(pack_texts(subwords, texts), overlap=4)
    individual_scores = [
        model.log10_probabilities(pack_texts(subwords, [text]), overlap=4)[0]
        for text in texts
    ]
    monkeypatch.setattr(word_batches, "_CHUNK_BYTES", 5000)
    assert np.allclose(batch_scores, individual_scores)
    assert np.allclose(
        batch_scores, model.log10_probabilities(pack_texts(subwords, texts), overlap=4)
    )


def test_training_improves_held_out_likelihood_over_subword_frequencies(
    sample, subwords
):
    model, texts = sample
    ids, _ = word_batches.unpack_subword_ids(
        pack_texts(subwords, texts), subwords.id_type
    )
    class_priors = np.bincount(
        model.class_of[ids], minlength=model.shape.classes
    ) / len(ids)
    untrained_model = replace(
        model, parameters=attention.init_parameters(model.shape, class_priors, seed=0)
    )
    untrained_score, trained_score = (
        m.log10_probabilities(pack_texts(subwords, texts), 4).sum()
        for m in (untrained_model, model)
    )
    assert trained_score > 0.93 * untrained_score
    assert np.allclose(
        np.bincount(model.class_of, 10**model.log10_in_class)[class_priors > 0], 1
    )


def test_attention_learns_dependencies_beyond_previous_token(spark, subwords):
    rng = np.random.default_rng(3)
    animals = ["cat", "dog", "fox", "owl"]
    train_df = make_df(
        spark, [(doc_id, f"{rng.choice(animals)} and " * 7) for doc_id in range(6000)]
    )
    model = train_model(train_df, subwords, schedule=[(1, 0.02)] * 3)
    eval_df = make_df(
        spark,
        [(1, "cat and " * 7), (2, "cat and dog and fox and owl and " + "cat and " * 3)],
    )
    ids_col = lm_scoring.subword_ids("text", subwords)
    scores_df = eval_df.select("doc_id", lm_scoring.log10_probability(ids_col, model))
    (_, repeated_score), (_, mixed_score) = collect_sorted_rows(scores_df)
    assert repeated_score > mixed_score + 3
