"""Column expressions and Arrow helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from pyspark.sql.udf import UserDefinedFunction

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_ROWS_PER_SLICE = 256


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty."""
    return empty_if_null(text).cast("binary")


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(empty_if_null(text))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(docs: DataFrame) -> Column:
    """Build a join key that identifies documents even when ids are null or duplicated.

    Rows share a key only if both their id and text match. Keys sort by id, nulls last.
    """
    return F.struct(
        docs["doc_id"].isNull().alias("no_id"),
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def make_arrow_udf(func: Callable, return_type: str) -> UserDefinedFunction:
    """Wrap a row-wise text function in an Arrow UDF.

    Only one row's arguments and one slice of results are held as Python objects at a time.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def iter_result_slices(columns: Sequence[pa.Array]) -> Iterator[pa.Array]:
        results = (func(*(value.as_py() for value in row)) for row in zip(*columns))
        while result_slice := list(islice(results, _ROWS_PER_SLICE)):
            yield pa.array(result_slice, arrow_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        # Arrow's memory pool would otherwise retain buffers freed by earlier batches.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(
            list(iter_result_slices(columns)), arrow_type
        ).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)
