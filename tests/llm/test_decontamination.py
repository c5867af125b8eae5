"""Tests for greedy string tiling and the seed join against a brute-force all-pairs search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import decontamination, jobs
from playledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from playledger.llm.tables import read_table
from playledger.llm.tiling import greedy_string_tiling
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_tiles(item, text, min_length):
    item, text, tiles = list(item), list(text), []

    def match_length(item_start, text_start):
        pairs = zip([*item[item_start:], None], [*text[text_start:], None])
        return next(i for i, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        matches = (
            (-match_length(item_start, text_start), item_start, text_start)
            for item_start in range(len(item))
            for text_start in range(len(text))
        )
        neg_length, item_start, text_start = min(matches, default=(0, 0, 0))
        if -neg_length < min_length:
            return tiles
        item[item_start : item_start - neg_length] = text[
            text_start : text_start - neg_length
        ] = [None] * -neg_length
        tiles.append((item_start, text_start, -neg_length))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(-1, 1), max_size=25),
    st.lists(st.integers(-1, 1), max_size=40),
    st.integers(1, 4),
)
def test_tiling_matches_brute_force(item, text, min_length):
    tiles = greedy_string_tiling(
        np.array(item, np.int64), np.array(text, np.int64), min_length
    )
    assert tiles == reference_tiles(item, text, min_length)


def test_hash_collisions_do_not_produce_false_tiles():
    # A Thue-Morse word and its complement collide in every polynomial hash modulo 2 ** 64.
    item = np.array([i.bit_count() % 2 for i in range(1024)])
    for item_start, text_start, length in greedy_string_tiling(item, 1 - item, 4):
        assert (
            item[item_start : item_start + length]
            == 1 - item[text_start : text_start + length]
        ).all()


@pytest.mark.parametrize("bitmap_power", [6, 28])
def test_seed_join_finds_all_matching_pairs(spark, monkeypatch, bitmap_power):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_POWER", bitmap_power)
    rng = random.Random(1)
    docs, items = (
        [rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(k)) for _ in range(n)]
        for k, n in [(30, 50), (16, 20)]
    )
    tables = [
        [(i, " ".join(words)) for i, words in enumerate(rows)] for rows in (docs, items)
    ]
    contamination_df = find_contamination(
        make_df(spark, tables[0]), make_df(spark, tables[1], ITEMS_SCHEMA), 3, 0.6
    )
    expected = [
        (doc_id, item_id, coverage, tiles)
        for doc_id, text in enumerate(docs)
        for item_id, item in enumerate(items)
        if (tiles := reference_tiles(item, text, 3))
        and (coverage := sum(t[2] for t in tiles) / len(item)) >= 0.6
    ]
    actual = collect_sorted_rows(
        contamination_df, "doc_id", "item_id", "coverage", "tiles"
    )
    assert len(expected) > 20
    assert [
        (*row[:3], [tuple(tile.values()) for tile in row[3]]) for row in actual
    ] == expected


def test_flags_reordered_items_but_not_boilerplate(spark):
    boilerplate = "Which of the following is true?"
    words = generate_text(50, 36).split()
    items = [
        (1, f"{boilerplate} {' '.join(words)}"),
        (2, f"{boilerplate} {generate_text(51, 30)}"),
        (3, "One"),
        (None, None),
    ]
    reordered = " unrelated ".join(
        " ".join(words[i : i + 6]) for i in range(30, -1, -6)
    )
    overlapping_docs = [
        (
            20,
            f"{generate_text(52, 300)} “{items[0][1].upper()}” {generate_text(53, 300)}",
        ),
        (21, reordered),
        (21, reordered),
        (None, items[1][1]),
        (22, f"{boilerplate} {' '.join(words[:8])}"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, EDGE_CASE_DOCUMENTS + overlapping_docs)
    )
    contamination_df = find_contamination(
        docs_df, with_conflicting_columns(make_df(spark, items * 2, ITEMS_SCHEMA))
    )
    flagged_df = flag_contaminated(docs_df, contamination_df)
    assert flagged_df.count() == docs_df.count()
    assert collect_sorted_rows(
        flagged_df.filter("contaminated"), "doc_id", "item_id", "coverage"
    ) == [(20, 1, 1.0), (21, 1, 36 / 42), (21, 1, 36 / 42), (None, 2, 1.0)]
    clean_df = drop_contaminated(docs_df, contamination_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == collect_sorted_rows(
        make_df(spark, EDGE_CASE_DOCUMENTS + overlapping_docs[-1:])
    )


def test_flags_sample_documents_containing_benchmark_items(spark):
    def read_normalized_texts(table_name, id_col):
        rows = collect_sorted_rows(
            read_table(spark, input_dir, table_name), id_col, "text"
        )
        return [
            (row_id, " ".join(["", *re.findall(r"\w+", text.casefold()), ""]))
            for row_id, text in rows
        ]

    input_dir = data_dir("sf0.01")
    items = [text for _, text in read_normalized_texts("benchmark", "item_id")]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents", "doc_id")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            jobs.flag_benchmark_contamination(spark, input_dir),
            "doc_id",
            "contaminated",
        )
        == expected
    )


def test_empty_inputs_have_no_contamination(spark):
    docs_df = make_df(spark, [(1, generate_text(1, 20))])
    items_df = make_df(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).isEmpty()
    assert collect_sorted_rows(
        flag_contaminated(docs_df, find_contamination(docs_df, items_df.limit(0)))
    ) == [(1, False, 0.0, None, None)]
