"""Tests for the helpers shared by all text operators."""

from playledger.llm.texts import make_arrow_udf
from tests.comparison import collect_sorted_rows


def test_arrow_udf_keeps_nested_results_aligned_in_large_batch(spark):
    def make_struct(number):
        return {"copies": [number] * (number % 3)} if number % 5 else None

    struct_col = make_arrow_udf(make_struct, "copies array<long>")("id").alias(
        "described"
    )
    rows = collect_sorted_rows(
        spark.range(1000, numPartitions=1).select("id", struct_col)
    )
    assert rows == [(number, make_struct(number)) for number in range(1000)]
