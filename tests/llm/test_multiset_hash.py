"""Tests for the multiset hash's algebraic properties and its lanes against a Python reference."""

import hashlib
import struct

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playledger.llm import multiset_hash
from playledger.llm.multiset_hash import fingerprint
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


def reference_lanes(text):
    lanes = [0] * 80
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha256(paragraph.encode()).digest()
        for lane in range(80):
            lane_hash = xxh64_intdigest(
                digest, xxh64_intdigest(struct.pack("<i", lane), 42)
            )
            lanes[lane] += lane_hash if lane < 16 else (lane_hash & 2) - 1
    return [value % 2 ** (32 if lane < 16 else 16) for lane, value in enumerate(lanes)]


def test_edge_case_fingerprints_match_reference(spark):
    docs_df = multiset_hash.with_fingerprints(
        with_conflicting_columns(make_df(spark, EDGE_CASE_DOCUMENTS))
    )
    rows = collect_sorted_rows(
        docs_df.select("text", "fingerprint", multiset_hash.to_hex("fingerprint"))
    )
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for text, lanes, hex_digest in rows:
        assert lanes == reference_lanes(text)
        assert hex_digest == struct.pack(">16I64H", *lanes).hex()
    assert "Python" not in get_physical_plan(docs_df)
    assert multiset_hash.with_fingerprints(make_df(spark, [])).isEmpty()


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\na", "a\nb\nC", "ab\nc"]
    rows = collect_sorted_rows(
        make_df(spark, list(enumerate(texts))).select("doc_id", fingerprint("text"))
    )
    assert [lanes == rows[0][1] for _, lanes in rows] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_adds_and_deletes_paragraphs_without_original_text(spark):
    after_add = multiset_hash.add_paragraphs(
        fingerprint(F.lit("a\nb")), F.lit(["c", None, "a"])
    )
    after_delete = multiset_hash.delete(after_add, F.lit(["b", "a"]))
    unchanged = multiset_hash.delete(after_add, F.lit(None).cast("array<string>"))
    assert list(spark.range(1).select(after_add, after_delete, unchanged).first()) == [
        reference_lanes(text) for text in ("a\na\nb\nc", "c\na", "a\na\nb\nc")
    ]


def test_incremental_update_matches_full_recompute(spark):
    texts = [
        None,
        "",
        "a",
        "a\nb\nc",
        "a\nx\nc\nd\ne",
        "c\nb\na",
        generate_text(1, 500),
    ]
    edits_df = make_df(
        spark,
        [(old, new) for old in texts for new in texts],
        "text string, edited_text string",
    )
    compared_df = multiset_hash.compare_edits(multiset_hash.with_fingerprints(edits_df))
    for old, new, lanes, similarity in collect_sorted_rows(
        compared_df, "text", "edited_text", "edited_fingerprint", "near_edited"
    ):
        assert lanes == reference_lanes(new)
        assert 0 <= similarity <= 1
        assert (similarity == 1) == (lanes == reference_lanes(old))


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    def make_text(trial, num_shared, suffix):
        return "\n".join(f"{trial} {i} {suffix * (i >= num_shared)}" for i in range(20))

    rows = [
        (
            num_shared,
            make_text(trial, num_shared, "a"),
            make_text(trial, num_shared, "b"),
        )
        for num_shared in (0, 10, 15)
        for trial in range(40)
    ]
    edits_df = make_df(spark, rows, "kept int, text string, edited_text string")
    compared_df = multiset_hash.compare_edits(multiset_hash.with_fingerprints(edits_df))
    means = collect_sorted_rows(compared_df.groupBy("kept").avg("near_edited"))
    assert np.allclose([mean for _, mean in means], [0.05, 0.5, 0.75], atol=0.05)


def test_document_fingerprints_sum_to_corpus_fingerprint(spark):
    docs_df = multiset_hash.with_fingerprints(
        make_df(spark, [(1, "a\nb"), (2, None), (3, "c\na")])
    )
    total_col = multiset_hash.total(F.col("fingerprint"))
    assert docs_df.agg(total_col).first()[0] == reference_lanes("a\na\nb\nc")
    assert docs_df.limit(0).agg(total_col).first()[0] == reference_lanes("")
