"""Strictly typed accessors for JSON bodies.

`from_json` cannot distinguish a missing key from a JSON null, and both it and `variant_get` coerce
between numbers and strings. The decoders' fallbacks depend on those distinctions, so each body is
parsed once into a variant and every accessor checks the value's type.

Each body is wrapped in a two-element array with a sentinel as the second element. This works around
two issues with Spark variants:

- The parser stops after the first value and ignores trailing content. In that case the sentinel is
  missing from its expected position. The sentinel is random, so a body cannot spoof it.
- Strings are decoded with the JVM's default charset, which is locale-dependent before Java 18. If
  the sentinel is decoded incorrectly, strings are re-read from the raw body.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.json_pruning import prune_json_column

_SENTINEL_ID = uuid.uuid4().hex
_END_SENTINEL = _SENTINEL_ID + " ✓"
# Every object, and only an object, casts to this type. It is used for values that are only tested
# or counted, because it avoids both copying them and casts that are slow to fail.
_ANY_OBJECT_SCHEMA = "struct<unused: binary>"


@dataclass(frozen=True, eq=False)
class JsonNode:
    """A JSON path into a parsed `document`, built like `body["response"]["players"][0]`.

    Predicates never return null. Accessors return null on a type mismatch. `source` is the raw JSON
    containing the document at path `origin`; it is null unless strings need to be re-read.
    """

    document: Column
    source: Column
    origin: str = "$"
    steps: str = ""

    def __getitem__(self, key: str | int) -> JsonNode:
        suffix = f"[{key}]" if isinstance(key, int) else f".{key}"
        return replace(self, steps=self.steps + suffix)

    def exists(self) -> Column:
        """Check whether the path exists, even if its value is a JSON null."""
        return self._read("variant").isNotNull()

    def is_null(self) -> Column:
        """Check whether the value is an explicit JSON null, as opposed to missing."""
        return F.is_variant_null(self._read("variant"))

    def is_object(self) -> Column:
        """Check whether the value is an object."""
        return self._read(_ANY_OBJECT_SCHEMA).isNotNull()

    def is_text(self) -> Column:
        """Check whether the value is a string. Any value casts to string, but only strings to binary."""
        return self._read("binary").isNotNull()

    def key_count(self) -> Column:
        """Return the number of keys in an object."""
        return F.array_size(
            F.map_keys(self._read(f"map<string, {_ANY_OBJECT_SCHEMA}>"))
        )

    def length(self) -> Column:
        """Return the number of elements in an array."""
        return F.array_size(self._read(f"array<{_ANY_OBJECT_SCHEMA}>"))

    def text(self) -> Column:
        """Return the unescaped string value."""
        value = self._read("binary").cast("string")
        return F.when(self.source.isNull(), value).when(
            self.is_text(), self._read_source()
        )

    def integer(self, data_type: str = "bigint") -> Column:
        """Return the value if it is an integer literal that fits in `data_type`."""
        return F.when(
            self._type() == "BIGINT", self._read("bigint").try_cast(data_type)
        )

    def number(self) -> Column:
        """Return a number in any notation as a double."""
        return F.when(
            self._type().rlike("^(BIGINT|DECIMAL|DOUBLE)"), self._read("double")
        )

    def records(
        self, keys: Sequence[str], decode_fn: Callable[[dict[str, JsonNode]], Column]
    ) -> Column:
        """Map `decode_fn` over this array, passing it each element's nodes for `keys`.

        Extracting the keys from all elements at once is about twice as fast as a path lookup per
        element.
        """
        records = self._read(
            f"array<struct<{', '.join(f'{key}: variant' for key in keys)}>>"
        )
        sources = F.from_json(self._read_source(), "array<string>")

        def decode_record(record: Column, source: Column) -> Column:
            return decode_fn(
                {key: JsonNode(record[key], source, f"$.{key}") for key in keys}
            )

        return F.zip_with(records, F.coalesce(sources, F.array()), decode_record)

    def _type(self) -> Column:
        return F.schema_of_variant(self._read("variant"))

    def _read(self, data_type: str) -> Column:
        if data_type == "variant" and not self.steps:
            return self.document
        return F.try_variant_get(self.document, "$" + self.steps, data_type)

    def _read_source(self) -> Column:
        return F.get_json_object(self.source, self.origin + self.steps)


def parse_bodies(responses_df: DataFrame) -> tuple[DataFrame, JsonNode]:
    """Parse the `body` column once and return the extended DataFrame and the root JSON node.

    For invalid JSON, every path is missing. A body leaves the JVM for `prune_json_column` only if
    the variant parser rejects it and it looks like an object. If the pruned body is still too large
    to parse, the job fails rather than treating the body as malformed.
    """
    parsed_df = responses_df.withColumn(
        "_first_try", F.try_parse_json(_wrap_with_sentinel("body"))
    )
    trimmed_body = F.btrim("body", F.lit(" \t\r\n"))
    needs_fallback = (
        F.col("_first_try").isNull()
        & trimmed_body.startswith("{")
        & trimmed_body.endswith("}")
    )
    parsed_df = parsed_df.withColumn(
        "_pruned", prune_json_column(F.when(needs_fallback, F.col("body")))
    )

    document = F.col("_document")
    sentinel = F.try_variant_get(document, "$[1]", "string")
    error_message = F.concat(
        F.lit("a value is too large to decode in: "), F.left("body", F.lit(200))
    )
    parse_result = F.coalesce(
        "_first_try",
        F.try_parse_json(_wrap_with_sentinel("_pruned")),
        F.when(F.col("_pruned").isNotNull(), F.raise_error(error_message)),
    )
    parsed_df = parsed_df.withColumn("_document", parse_result).withColumns(
        {
            "_document": F.when(sentinel.startswith(_SENTINEL_ID), document),
            "_source": F.when(
                sentinel != _END_SENTINEL,
                _wrap_with_sentinel(F.coalesce("_pruned", "body")),
            ),
        }
    )
    return parsed_df, JsonNode(document, F.col("_source"))[0]


def _wrap_with_sentinel(body: Column | str) -> Column:
    return F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
