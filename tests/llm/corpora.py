"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "count",
    "fingerprint",
    "score",
    "bucket",
    "lot",
    "rank",
    "serial",
    "words",
    "tokens",
    "token",
    "address",
    "copy",
    "place",
    "offset",
    "layout",
    "paths",
    "quality",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ré sü ti vo".split()
_STOP_WORDS = "the of and to in".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text of `num_words` random words, with a few sentences per line."""
    rng, parts = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(4, 14))
        sentence = " ".join(
            _generate_word(rng) for _ in range(sentence_length)
        ).capitalize()
        parts += [sentence, rng.choice([". ", ". ", ".\n"])]
        num_words -= sentence_length
    return "".join(parts).strip()


def _generate_word(rng: random.Random) -> str:
    if rng.random() < 0.25:
        return rng.choice(_STOP_WORDS)
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "ÉCOLE Straße İstanbul 東京 🙂 a\u00a0b c\u0085d e\x1cf nul\x00byte"),
    (6, generate_text(1, 40)),
    (6, generate_text(1, 40)),
    (7, generate_text(1, 40)),
    (8, generate_text(2, 30)),
    (8, generate_text(3, 30)),
    (None, generate_text(4, 25)),
    (None, None),
    (-(2**63), generate_text(5, 30_000)),
    (2**63 - 1, "x" * 100_000),
]


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows` with three partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflict-prone names, which operators must tolerate and leave unchanged."""
    extra_cols = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(
        {**extra_cols, "odd.name": F.create_map(F.lit("a"), F.lit(1))}
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
