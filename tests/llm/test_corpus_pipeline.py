"""Tests that each corpus pipeline stage removes only the documents it targets."""

import hashlib

import pytest

import corpus_pipeline
from playledger.llm.tables import read_table
from playledger.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 40 + doc_id)) for doc_id in range(100, 220)
]
# Synthetic low-quality, duplicate and contaminated documents.
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 80).upper().replace(" ", "!! "))
    for doc_id in range(300, 340)
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, CLEAN_DOCS[1][1].replace(" ", "  ").replace("the", "THE")),
]
CONTAMINATED_DOCS = [
    (500, f"{generate_text(500, 60)}\n{BENCHMARK_ITEM}\n{generate_text(501, 60)}")
]


def write_tables(spark, input_dir, docs):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[:90]] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[:30]
    ]
    with_conflicting_columns(make_df(spark, docs)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    make_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    input_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    docs_df = read_table(spark, input_dir, "documents")
    for (_, stage), remaining in zip(
        corpus_pipeline.STAGES,
        [DUPLICATE_DOCS + CONTAMINATED_DOCS, CONTAMINATED_DOCS, []],
    ):
        filtered_df = materialize(stage(spark, docs_df, input_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert (
            collect_sorted_rows(filtered_df, "doc_id", "text") == CLEAN_DOCS + remaining
        )
        docs_df = filtered_df


@pytest.mark.parametrize(
    "docs",
    [
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_DOCUMENTS,
        [],
    ],
    ids=["odd", "none"],
)
def test_pipeline_outputs_tokenized_clean_documents(spark, tmp_path, docs):
    encoded_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs))
    assert collect_sorted_rows(
        encoded_df.filter("doc_id BETWEEN 100 AND 999"), "doc_id", "decoded_sha256"
    ) == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in CLEAN_DOCS
        if docs
    ]
