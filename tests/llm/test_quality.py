"""Tests for the rule ensemble on known functions and the classifier on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm import jobs, quality
from playledger.llm.rule_ensemble import fit_lasso, fit_rules
from playledger.llm.tables import read_table
from playledger.llm.text_statistics import measure
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic documents and labels, with every fourth text corrupted to be low quality."""
    texts = [generate_text(i, 20 + i) for i in range(200)]
    docs = [
        (100 + i, text if i % 4 else text.replace(" ", "### "))
        for i, text in enumerate(texts)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in docs]
    labels += [*labels[:5], (None, 0), (1, None), (2, 7), (9999, 0)]
    return with_conflicting_columns(
        make_df(spark, docs + EDGE_CASE_DOCUMENTS)
    ), with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA))


def test_classifier_meets_min_recall_on_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    scored_rows = collect_sorted_rows(jobs.classify_quality(spark, input_dir))
    assert len(scored_rows) == read_table(spark, input_dir, "documents").count()
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    labels = dict(
        collect_sorted_rows(read_table(spark, input_dir, "labels"), "doc_id", "quality")
    )
    for label, min_recall in [(0, 0.85), (1, 0.97)]:
        is_correct = [
            predicted == label
            for doc_id, held_out, _, predicted in scored_rows
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    (tmp_path / "documents.parquet").symlink_to(f"{input_dir}/documents.parquet")
    flipped_label = F.when(jobs.is_held_out(4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = read_table(spark, input_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert jobs.train_quality_model(spark, str(tmp_path)) == jobs.train_quality_model(
        spark, input_dir
    )


def test_scores_edge_cases_and_drops_low_quality_documents(spark, labelled):
    docs_df, labels_df = labelled
    model = quality.fit_classifier(docs_df, labels_df)
    scored_rows = collect_sorted_rows(quality.score_documents(docs_df, model))
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, predicted in scored_rows if predicted
    ]
    assert collect_sorted_rows(
        filtered_df.filter("doc_id BETWEEN 100 AND 300"), "doc_id"
    ) == [(doc_id,) for doc_id in range(100, 300) if doc_id % 4]


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, monkeypatch
):
    docs_df, labels_df = labelled
    monkeypatch.setattr(
        quality, "fit_rules", lambda features, *_, **__: features.tolist()
    )
    sample = quality.fit_classifier(docs_df, labels_df, max_rows=20)
    assert len(sample) == 20
    assert sample == quality.fit_classifier(
        docs_df.repartition(5), labels_df.repartition(2), max_rows=20
    )


def test_predictions_are_constant_with_fewer_than_two_classes(spark, labelled):
    docs_df, labels_df = labelled
    for train_labels_df, expected_count in [
        (labels_df.limit(0), docs_df.count()),
        (labels_df.filter("quality = 0"), 0),
    ]:
        assert (
            quality.drop_low_quality(
                docs_df, quality.fit_classifier(docs_df, train_labels_df)
            ).count()
            == expected_count
        )
    assert quality.score_documents(
        docs_df.limit(0), quality.fit_classifier(docs_df.limit(0), labels_df)
    ).isEmpty()


def test_sparse_compiled_rules_recover_conjunction(spark):
    features = np.random.default_rng(1).random((3000, 4))
    labels = (
        (features[:, 0] > 0.5) & (features[:, 1] < 0.6) | (features[:, 2] > 0.9)
    ).astype(int)
    model = fit_rules(features[:2000], labels[:2000], "abcd", penalty=0.003)
    assert len(model.describe()) == len(model.weights) < 25
    rows = [(i, *row) for i, row in enumerate(features[2000:].tolist())]
    held_out_df = make_df(
        spark, rows, "id long, a double, b double, c double, d double"
    )
    scores = np.array(
        collect_sorted_rows(
            held_out_df.select("id", model.probability(F.struct(*"abcd")))
        )
    )[:, 1]
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.98


def test_lasso_converges_to_optimum():
    rng = np.random.default_rng(2)
    design_matrix = np.column_stack([np.ones(500, bool), rng.random((500, 12)) < 0.4])
    labels = (
        rng.random(500)
        < 1 / (1 + np.exp(1 - 3 * design_matrix[:, 1] + 2 * design_matrix[:, 2]))
    ).astype(int)
    weights = fit_lasso(design_matrix, labels, penalty=0.02)
    gradient = (
        (1 / (1 + np.exp(-(design_matrix @ weights))) - labels) @ design_matrix / 500
    )
    assert abs(gradient[0]) < 1e-4 and (np.abs(gradient) < 0.0201).all()
    assert np.allclose(gradient[1:3], -0.02 * np.sign(weights[1:3]), atol=1e-4)
    assert np.count_nonzero(weights) <= 5


def test_computes_statistics_for_short_text():
    stats = measure(b"Go go go, 42 ##!\n\nno end\nno end")
    assert (stats.words, stats.longest_word, stats.words_per_line) == (9, 3, 3)
    assert (stats.repeated_line_share, stats.finished_line_share) == (1 / 3, 1 / 3)
    assert (stats.symbols_per_word, stats.upper_case_share) == (2 / 9, 1 / 16)
    assert not any(measure(b""))
