"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playledger.llm import jobs, simhash
from playledger.llm.tables import read_table
from playledger.scratch import materialize
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(docs):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    components = {value: {value} for _, value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))

    def min_doc_id(members):
        return min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in members and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, value, min_doc_id(components[value])) for doc_id, value in fingerprints
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_sample_groups_match_brute_force(spark):
    input_dir = data_dir("sf0.001")
    expected = reference_groups(
        collect_sorted_rows(read_table(spark, input_dir, "documents"), "doc_id", "text")
    )
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert collect_sorted_rows(jobs.group_near_duplicates(spark, input_dir)) == [
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    ]


def test_edge_case_groups_match_brute_force(spark):
    groups_df = simhash.near_duplicate_groups(
        with_conflicting_columns(make_df(spark, EDGE_CASE_DOCUMENTS))
    )
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in reference_groups(EDGE_CASE_DOCUMENTS)
    ]
    assert sorted(collect_sorted_rows(groups_df), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    "distance, segment_bits, capacity",
    [(0, 2, 16), (1, 2, 16), (2, 2, 16), (2, 8, 2), (3, 4, 99)],
)
def test_range_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segment_bits, capacity
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(200):
        values.append(
            rng.choice(values) ^ sum(1 << bit for bit in rng.sample(range(64), 2))
        )
        values.append(rng.choice(values) ^ 1 << rng.randrange(64))
    # Simulate skew: every segment of these values has half its bits set, so they share one cell.
    values += [
        0x5555555555555555 ^ sum(3 << 2 * i for i in range(6) if n >> i & 1)
        for n in range(64)
    ]
    values = sorted({to_signed_int64(value) for value in values})

    fingerprints_df = make_df(spark, [(value,) for value in values], "fingerprint long")
    pairs_df = simhash.find_near_duplicate_pairs(
        fingerprints_df, distance, segment_bits, capacity
    ).distinct()
    assert collect_sorted_rows(pairs_df) == [
        pair
        for pair in combinations(values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(7, 5000)
    near_duplicates = [
        (20, long_text),
        (21, long_text.upper().replace("É", "é").replace("Ü", "ü") + " More"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, EDGE_CASE_DOCUMENTS + near_duplicates)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [doc_id for doc_id, in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        -(2**63),
        1,
        4,
        5,
        6,
        8,
        8,
        20,
        2**63 - 1,
        None,
    ]
    assert deduplicated_df.filter(F.col("fingerprint") != "extra").isEmpty()


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_df(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(make_df(spark, [])).isEmpty()


@pytest.mark.parametrize("capacity", [16, 0], ids=["sparse", "crowded"])
def test_cell_join_avoids_broadcast_for_small_fingerprint_file(spark, capsys, capacity):
    fingerprints_df = materialize(
        spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    )
    simhash.find_near_duplicate_pairs(fingerprints_df, cell_capacity=capacity).explain()
    assert set(re.findall(r"(\w+Join) .*Inner", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }


def test_group_assignment_join_avoids_broadcast(spark, capsys):
    simhash.near_duplicate_groups(make_df(spark, EDGE_CASE_DOCUMENTS)).explain()
    assert set(re.findall(r"(\w+Join) .*Inner", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }
