"""Document-level text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import operator
import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from playledger.llm.texts import make_arrow_udf, utf8_bytes

_SENTENCE_TERMINATORS = b".!?"
_SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"
_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SYMBOLS,
    b"!",
    b".",
    b",",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in char_class for byte in range(256)] for char_class in _CHARACTER_CLASSES],
    int,
)
_SHORT_WORD_BYTES = 3


class TextStatistics(NamedTuple):
    """Input features for the quality classifier. Lengths are in bytes."""

    words: float
    mean_word_length: float
    longest_word: float
    short_word_share: float
    distinct_word_share: float
    stutter_share: float
    repeated_trigram_share: float
    words_per_line: float
    repeated_line_share: float
    finished_line_share: float
    upper_case_share: float
    digit_share: float
    symbols_per_word: float
    exclamations_per_word: float
    full_stops_per_word: float
    commas_per_word: float


def text_statistics(text: Column | str) -> Column:
    """Return the full text's `TextStatistics` as a struct, all zeros for null or empty text."""
    schema = ", ".join(f"{name} double" for name in TextStatistics._fields)
    return make_arrow_udf(measure, schema)(utf8_bytes(text))


def measure(text: bytes) -> TextStatistics:
    """Compute the statistics for a single text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    lower, upper, digits, symbols, exclamations, full_stops, commas = (
        class_counts.tolist()
    )
    num_trigrams = max(len(words) - 2, 0)
    num_distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    return TextStatistics(
        words=float(len(words)),
        mean_word_length=_safe_ratio(word_lengths.sum(), len(words)),
        longest_word=float(word_lengths.max(initial=0)),
        short_word_share=_safe_ratio(
            np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES), len(words)
        ),
        distinct_word_share=_safe_ratio(len(set(words)), len(words)),
        stutter_share=_safe_ratio(sum(map(operator.eq, words, words[1:])), len(words)),
        repeated_trigram_share=_safe_ratio(
            num_trigrams - num_distinct_trigrams, num_trigrams
        ),
        words_per_line=_safe_ratio(len(words), len(lines)),
        repeated_line_share=_safe_ratio(len(lines) - len(set(lines)), len(lines)),
        finished_line_share=_safe_ratio(
            sum(line[-1] in _SENTENCE_TERMINATORS for line in lines), len(lines)
        ),
        upper_case_share=_safe_ratio(upper, upper + lower),
        digit_share=_safe_ratio(digits, len(text)),
        symbols_per_word=_safe_ratio(symbols, len(words)),
        exclamations_per_word=_safe_ratio(exclamations, len(words)),
        full_stops_per_word=_safe_ratio(full_stops, len(words)),
        commas_per_word=_safe_ratio(commas, len(words)),
    )


def _safe_ratio(numerator: float, denominator: float) -> float:
    return float(numerator / denominator) if denominator else 0.0
