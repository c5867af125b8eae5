"""Detect license statements in documents by exact phrase matching and template containment.

A single pass over the texts finds the phrases and reduces each text block to the set of template
words it contains. All later steps operate on those small sets, so no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.containment import containment_join
from playledger.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from playledger.llm.texts import alphanumeric_words, make_arrow_udf, utf8_bytes
from playledger.scratch import materialize

CONTAINMENT_THRESHOLD = 0.9

# Split blocks at blank lines and after lines that end a sentence, so wrapped lines stay together.
_BLOCK_END = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)")
_SCAN_SCHEMA = """
    n_words long,
    phrases array<struct<label string, first_word long>>,
    blocks array<struct<first_word long, n_words long, tokens array<int>>>
"""

LabeledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    phrases: LabeledTexts = LICENSE_PHRASES,
    templates: LabeledTexts = LICENSE_TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, matched `phrases` and `notices`, and their `labels`.

    Text is tokenized with `alphanumeric_words`, and word offsets are zero-based. Every occurrence
    of a phrase is reported with its `label` and `first_word`. A notice is a block that contains at
    least the fraction `threshold` of a template's distinct words. It has `first_word`, `n_words`,
    `label`, `containment` and `outdone`, which is true when another template matches a strict
    superset of its matched words. Such subsumed notices contribute no label, so "CC BY-NC" is not
    also labelled "CC BY"; ties keep both labels.

    Null text is treated as empty and yields empty arrays. Duplicate rows are preserved, and other
    columns are ignored.
    """
    scanner = _LicenseScanner(
        phrases, [template_text for _, template_text in templates]
    )
    scan_result = make_arrow_udf(scanner.read, _SCAN_SCHEMA)(utf8_bytes("text"))
    scanned_df = docs.select("doc_id", scan_result.alias("reading"))
    indexed_df = materialize(
        scanned_df.select(
            F.monotonically_increasing_id().alias("serial"), "doc_id", "reading.*"
        )
    )

    blocks_df = indexed_df.select("serial", F.inline("blocks"))
    label = F.lit([label for label, _ in templates]).cast("array<string>")[
        F.col("template")
    ]
    all_notices = F.sort_array(
        F.flatten(F.collect_list(F.transform("found", _build_notice)))
    )
    notices_df = (
        containment_join(blocks_df, scanner.templates, threshold)
        .groupBy("serial", "first_word", "n_words")
        .agg(
            F.collect_list(
                F.struct(label.alias("label"), "containment", "shared")
            ).alias("found")
        )
        .groupBy("serial")
        .agg(all_notices.alias("notices"))
    )
    joined_df = indexed_df.join(notices_df, "serial", "left").select(
        "doc_id",
        "n_words",
        "phrases",
        F.coalesce("notices", F.array()).alias("notices"),
    )
    maximal_notices = F.filter("notices", lambda notice: ~notice["outdone"])
    return joined_df.withColumn(
        "labels", F.sort_array(F.array_union("phrases.label", maximal_notices["label"]))
    )


def _build_notice(match: Column) -> Column:
    def is_strict_superset(other: Column) -> Column:
        missing_tokens = F.array_except(match["shared"], other["shared"])
        return (F.size(missing_tokens) == 0) & (
            F.size(other["shared"]) > F.size(match["shared"])
        )

    return F.struct(
        "first_word",
        "n_words",
        match["label"].alias("label"),
        match["containment"].alias("containment"),
        F.exists("found", is_strict_superset).alias("outdone"),
    )


class _LicenseScanner:
    """Tokenizes text, finds exact phrases and maps each block's template words to token ids."""

    def __init__(self, phrases: LabeledTexts, templates: Sequence[str]):
        tokenized_phrases = [
            (label, alphanumeric_words(phrase.encode())) for label, phrase in phrases
        ]
        self._phrases = [
            (label, _join_and_pad(words)) for label, words in tokenized_phrases if words
        ]
        word_sets = [
            set(alphanumeric_words(template.encode())) for template in templates
        ]
        self._numbers = {
            word: i for i, word in enumerate(sorted(set().union(*word_sets)))
        }
        self._vocabulary = frozenset(self._numbers)
        self.templates = [
            {self._numbers[word] for word in words} for words in word_sets
        ]

    def read(self, text: bytes) -> tuple[int, list, list]:
        words, blocks = [], []
        for block in map(alphanumeric_words, _BLOCK_END.split(text)):
            if tokens := [
                self._numbers[word] for word in self._vocabulary.intersection(block)
            ]:
                blocks.append((len(words), len(block), tokens))
            words += block
        return len(words), list(self._find_phrases(_join_and_pad(words))), blocks

    def _find_phrases(self, padded_text: bytes) -> Iterator[tuple[str, int]]:
        for label, phrase in self._phrases:
            word_index = 0
            prev_offset = 0
            match_offset = padded_text.find(phrase)
            while match_offset >= 0:
                word_index += padded_text.count(b" ", prev_offset, match_offset)
                yield label, word_index
                prev_offset = match_offset
                match_offset = padded_text.find(phrase, match_offset + 1)


def _join_and_pad(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "
