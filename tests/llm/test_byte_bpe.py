"""Tests that BPE token ids match tiktoken and that encoding round-trips losslessly."""

import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from playledger.llm import byte_bpe, jobs
from playledger.llm.perfect_hash import PerfectHashTable
from playledger.llm.tables import read_table
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trip(spark, docs, ranks, expected_ids):
    encoded = byte_bpe.encode_documents(
        with_conflicting_columns(make_df(spark, docs)), ranks
    )
    unpacked = encoded.select(
        "doc_id", "n_tokens", byte_bpe.unpack_ids("token_ids").alias("ids")
    )
    actual = collect_sorted_rows(
        unpacked.withColumn("text", byte_bpe.decode(byte_bpe.pack_ids("ids"), ranks))
    )
    expected = [
        (doc_id, len(ids := expected_ids(text)), ids, (text or "").encode())
        for doc_id, text in docs
    ]
    assert len(actual) == len(expected)
    assert [row[0] for row in expected if row not in actual] == []


def test_sample_document_digests_match_tiktoken(spark, expected_ids):
    tables_dir, expected = data_dir("sf0.001"), []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, tables_dir, "documents"), "doc_id", "text"
    ):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(raw).hexdigest()
            for raw in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(jobs.tokenize_documents(spark, tables_dir)) == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, expected_ids):
    rng = random.Random(1)
    fragments = [
        *" \n\t'aaesté1٣²東🙂\u00a0\u2028\x1f-",
        "'ll",
        "'S",
        "  ",
        "the",
        "<|endoftext|>",
    ]
    random_docs = [(100 + i, "".join(rng.choices(fragments, k=40))) for i in range(300)]
    assert_round_trip(
        spark,
        [*EDGE_CASE_DOCUMENTS, (99, " " * 5000 + "a"), *random_docs],
        ranks,
        expected_ids,
    )
    assert_round_trip(spark, [], ranks, expected_ids)


def test_pretokenization_matches_tiktoken_across_unicode_versions(
    spark, ranks, expected_ids
):
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    blocks = [
        (offset, code_points[offset : offset + 2048])
        for offset in range(0, len(code_points), 2048)
    ]
    docs = [
        (offset, "".join(f"{chr(code_point)}'s\n\n" for code_point in block))
        for offset, block in blocks
    ]
    assert_round_trip(spark, docs, ranks, expected_ids)


def test_invalid_utf8_is_replaced_and_invalid_ids_decode_to_null(spark, ranks):
    invalid_utf8_ids = byte_bpe.encode(F.unhex(F.lit("61FF")).cast("string"), ranks)
    inputs = (
        invalid_utf8_ids,
        F.lit(None).cast("binary"),
        F.lit(b"\x01\x00"),
        F.lit(b"\xff" * 4),
    )
    decoded = (
        spark.range(1).select(*(byte_bpe.decode(ids, ranks) for ids in inputs)).first()
    )
    assert list(decoded) == ["a\ufffd".encode(), None, None, None]


def test_perfect_hash_is_minimal_and_returns_none_for_unknown_keys(ranks):
    table = PerfectHashTable(ranks)
    assert sorted(map(table.slot, ranks)) == list(range(len(ranks)))
    assert all(table.get(token) == rank for token, rank in ranks.items())
    assert all(table.get(token + b"\xff\x00") is None for token in ranks)
    assert PerfectHashTable({}).get(b"") is None


def test_round_trip_encodes_text_only_once(spark):
    assert (
        get_physical_plan(
            jobs.tokenize_with_digests(make_df(spark, EDGE_CASE_DOCUMENTS))
        ).count("makeValid")
        == 1
    )


def test_round_trip_uses_one_python_eval_node_and_preserves_edge_case_texts(
    spark, expected_ids
):
    tokenized = jobs.tokenize_with_digests(
        with_conflicting_columns(make_df(spark, EDGE_CASE_DOCUMENTS))
    )
    assert get_physical_plan(tokenized).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(tokenized, "n_tokens", "decoded_sha256") == sorted(
        (len(expected_ids(text)), hashlib.sha256((text or "").encode()).hexdigest())
        for _, text in EDGE_CASE_DOCUMENTS
    )
