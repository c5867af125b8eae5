"""Tests for license phrase matching and the containment join against brute-force references."""

import random
import re

import pytest

from playledger.llm import jobs
from playledger.llm.containment import containment_join
from playledger.llm.license_notices import LICENSE_PHRASES
from playledger.llm.licenses import scan_licenses
from playledger.llm.tables import read_table
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

PHRASE_CASES = [
    (20, "CC-BY-NC cc by\nnc; Under the MIT license"),
    (
        21,
        "thunder the mit license, under the mit licenses, under the mit licenseé, cc_by_nc",
    ),
    (22, "The Apache License.\n\nVersion 2.0"),
]


def reference_base_result(doc_id, text):
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for label, phrase in LICENSE_PHRASES
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize(
    "rows",
    [None, EDGE_CASE_DOCUMENTS + PHRASE_CASES, []],
    ids=["sample", "odd", "none"],
)
def test_phrase_search_matches_brute_force(spark, tmp_path, rows):
    input_dir = data_dir("sf0.001") if rows is None else str(tmp_path)
    if rows is not None:
        with_conflicting_columns(make_df(spark, rows)).write.parquet(
            f"{input_dir}/documents.parquet"
        )
    docs = collect_sorted_rows(
        read_table(spark, input_dir, "documents"), "doc_id", "text"
    )
    scanned_rows = collect_sorted_rows(jobs.scan_licenses(spark, input_dir))
    assert sorted((row[:6] for row in scanned_rows), key=repr) == sorted(
        (reference_base_result(*doc) for doc in docs), key=repr
    )
    for *_, base_labels, labels, score in scanned_rows:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.9 <= score <= 1 if labels else score == 0


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_finds_all_matching_pairs(spark, threshold):
    rng = random.Random(1)
    weights = [1 / (1 + token) for token in range(40)]
    templates = [
        set(range(40)),
        set(),
        *({*rng.choices(range(40), weights, k=k)} for k in range(4, 24)),
    ]
    token_sets = [
        (set_id, list({*rng.choices(range(40), weights, k=set_id % 60)}))
        for set_id in range(300)
    ]
    matches_df = containment_join(
        make_df(spark, token_sets, "id long, tokens array<int>"), templates, threshold
    )
    assert collect_sorted_rows(matches_df, "id", "template", "containment") == [
        (set_id, template_id, containment)
        for set_id, tokens in token_sets
        for template_id, template in enumerate(templates)
        if template
        and (containment := len(template.intersection(tokens)) / len(template))
        >= threshold
    ]


def test_templates_match_reworded_and_line_wrapped_notices(spark):
    wrapped_notice = (
        "Permission is hereby granted, free of charge, to any person getting a copy\n"
        "of this software and associated documentation files (the 'Software'), to deal\n"
        "in the Software without restriction."
    )
    cases = [
        (f"{generate_text(1, 50)}\n{wrapped_notice}\n{generate_text(2, 50)}", ["mit"]),
        ("Version 3 of the GNU General Public License applies.", ["gpl-3"]),
        ("GNU Lesser General Public License, version 3", ["lgpl-3"]),
        (
            "Licensed under CC BY-NC 4.0.\r\nAll rights reserved.",
            ["all-rights-reserved", "cc-by-nc"],
        ),
        (
            "Licensed under CC BY-SA 4.0.\nLicensed under CC BY 4.0.",
            ["cc-by", "cc-by-sa"],
        ),
        ("Released under the BSD License.", []),
        ("That is all.\nKnow your rights!\nThe seat is reserved.", []),
    ]
    scanned_df = scan_licenses(
        make_df(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    )
    rows = collect_sorted_rows(scanned_df, "doc_id", "labels", "notices")
    assert [labels for _, labels, _ in rows] == [labels for _, labels in cases]
    (notice,) = rows[0][2]
    assert (notice["first_word"], notice["n_words"], notice["containment"]) == (
        50,
        29,
        23 / 24,
    )
