"""Test the bucketed ordering helpers against standard window functions on data with a hot key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playledger.operators import histories, ordering
from playledger.plans.specifications import load_specification
from playledger.plans.trends.jobs import profile_attribute_versions
from playledger.schemas import OBSERVATIONS
from tests.builders import append_parquet_files, day, make_df
from tests.comparison import assert_matches_sql, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, rng.randrange(40)]),
            position,
            rng.choice([None, 0, 0, 1, position]),
        )
        for position in rng.sample(range(-100_000, 100_000), NUM_ROWS)
    ]
    return spark.createDataFrame(
        rows, "session_id bigint, input_pos bigint, value bigint"
    )


@pytest.mark.parametrize("keys", [["session_id"], []])
def test_add_row_number_matches_window_row_number(skewed, keys):
    order = [F.desc_nulls_first("value"), "input_pos"]
    window = Window.partitionBy(*keys).orderBy(*order)
    expected_df = skewed.withColumn("n", F.row_number().over(window))
    assert collect_sorted_rows(
        ordering.add_row_number(skewed, keys, order, "n")
    ) == collect_sorted_rows(expected_df)


def test_hot_key_with_tied_values_is_split_into_balanced_buckets(skewed):
    bucketed_df = ordering.bucket_by_range(
        skewed, ["session_id"], ["value", "input_pos"]
    )
    bucket_sizes = collect_sorted_rows(
        bucketed_df.groupBy(ordering.BUCKET_COL).count(), "count"
    )
    assert max(bucket_sizes)[0] < NUM_ROWS / 5


def test_add_input_number_matches_row_number_ordered_by_section(skewed):
    section = F.col("value").isNull()
    window = Window.partitionBy("session_id").orderBy(section, "input_pos")
    expected_df = skewed.withColumn("n", F.row_number().over(window))
    assert collect_sorted_rows(
        ordering.add_input_number(skewed, "n", section)
    ) == collect_sorted_rows(expected_df)


def test_preceding_aggregates_span_bucket_boundaries(skewed):
    value = F.col("value")
    actual_df = ordering.with_preceding_aggregates(
        skewed,
        keys=["session_id"],
        order=["input_pos"],
        slices=ordering.bucket_by_number("input_pos"),
        sums={"sum": value},
        maxima={"max": value},
    )
    window = (
        Window.partitionBy("session_id")
        .orderBy("input_pos")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "sum": F.coalesce(F.sum(value).over(window), F.lit(0)),
            "max": F.max(value).over(window),
        }
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_group_minimum_matches_window_minimum(skewed):
    expected_df = skewed.withColumn(
        "low", F.min("input_pos").over(Window.partitionBy("session_id"))
    )
    actual_df = ordering.with_group_minimum(skewed, "session_id", "input_pos", "low")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_get_latest_rows_preserves_nulls_in_latest_row(spark):
    df = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, None)], "key int, at int, name string"
    )
    assert collect_sorted_rows(ordering.get_latest_rows(df, ["key"], ["at"])) == [
        (1, 2, None)
    ]


def test_attribute_versions_of_hot_account_span_buckets(spark, tmp_path):
    rng = random.Random(2)
    names = [
        name
        for _ in range(30)
        for name in [rng.choice(["a", None])] * rng.choice([1, 150])
    ]
    rows = [
        {
            "session_id": pos // 100,
            "input_pos": pos,
            "success": True,
            "account_id": "hot" if pos % 10 else f"cold {pos % 7}",
            "nickname": name,
            "parsed_at": day(1, pos // 500),
        }
        for pos, name in enumerate(names)
    ]
    versions_df = histories.build_attribute_versions(make_df(spark, OBSERVATIONS, rows))
    tables_dir = append_parquet_files(tmp_path, {OBSERVATIONS: rows})
    assert_matches_sql(
        versions_df, load_specification(profile_attribute_versions), tables_dir
    )
