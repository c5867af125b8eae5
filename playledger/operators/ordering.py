"""Skew-resistant ordered operations on groups that may be too large for one task.

A window function sends a whole group to one task, and a single run or account can make up a third
of a table. These helpers split each group into consecutive *buckets*, process the buckets in
parallel, and carry one summary row per bucket forward to the buckets that follow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playledger.functions.measures import zero_if_null
from playledger.scratch import materialize

BUCKET_COL = "_slice"
# A bucket of distinct integers spans 2 ** 14 values, so it holds at most that many rows.
_BUCKET_BITS = 14
# Number of salt values that `with_group_minimum` spreads each group across.
_NUM_SALTS = 1024


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's row with the greatest `order`, preserving nulls, plus any `extra_aggs`.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_struct = F.struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(
        F.max_by(value_struct, F.struct(*order)).alias("_latest"), *extra_aggs
    )
    return latest.select("*", "_latest.*").drop("_latest")


def bucket_by_number(number: Column | str) -> Column:
    """Return a bucket id for rows ordered by an integer that is unique within their group."""
    return F.shiftright(number, _BUCKET_BITS)


def bucket_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `BUCKET_COL` for an arbitrary sort order by range partitioning the rows.

    Range boundaries are sampled, so the result is materialized to keep them stable. Also adds
    `_serial`, which increases by one per row within a bucket.
    """
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    position_cols = {
        BUCKET_COL: F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_rows.withColumns(position_cols))


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group. Keys must not be null."""
    bucketed = bucket_by_range(rows, keys, order)
    preceding_count = zero_if_null(
        F.sum("_rows").over(_preceding_window(keys, [BUCKET_COL]))
    )
    offsets = (
        bucketed.groupBy(*keys, BUCKET_COL)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            *keys, BUCKET_COL, (preceding_count + 1 - F.col("_first")).alias("_shift")
        )
    )
    row_number = F.col("_serial") + F.col("_shift")
    return bucketed.join(offsets, [*keys, BUCKET_COL], "left").select(
        *rows.columns, row_number.alias(output_col)
    )


def add_conditional_row_index(
    rows: DataFrame, condition: Column, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add `output_col`, a 0-based index over the rows matching `condition` and null for the rest.

    Also returns the number of matching rows. Collects one row per bucket to avoid a join.
    """
    bucketed = bucket_by_range(rows, [], [condition, *order])
    bucket_stats = (
        bucketed.filter(condition)
        .groupBy(BUCKET_COL)
        .agg(F.min("_serial"), F.count("*"))
        .collect()
    )
    offsets, total = {}, 0
    for bucket_id, first_serial, size in sorted(bucket_stats):
        offsets[bucket_id], total = total - first_serial, total + size
    literals = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_index = F.when(condition, F.expr(f"_serial + array({literals})[{BUCKET_COL}]"))
    return bucketed.select(*rows.columns, row_index.alias(output_col)), total


def add_input_number(
    rows: DataFrame, output_col: str, *leading_order: Column
) -> DataFrame:
    """Add `output_col`, which numbers the distinct inputs of each session from 1 in list order.

    Inputs are sorted by `leading_order` first, if given. Buckets are derived directly from list
    positions, so unlike `add_row_number` this needs no sampling or materialization.
    """
    numbered = with_preceding_aggregates(
        rows,
        keys=["session_id"],
        order=[*leading_order, "input_pos"],
        slices=F.struct(*leading_order, bucket_by_number("input_pos")),
        sums={output_col: F.lit(1)},
    )
    return numbered.withColumn(output_col, F.col(output_col) + 1)


def with_preceding_aggregates(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slices: Column,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named running sums and maxima within each group, excluding the current row.

    `slices` is the bucket id. It must be non-decreasing in `order`, and neither it nor the keys may
    be null. On the first row of a group, sums are 0 and maxima are null.
    """
    sums, maxima = sums or {}, maxima or {}
    bucketed = rows.withColumn(BUCKET_COL, slices)
    within_bucket = _preceding_window([*keys, BUCKET_COL], order)
    preceding_buckets = _preceding_window(keys, [BUCKET_COL])
    agg_specs = [(name, F.sum, value) for name, value in sums.items()]
    agg_specs += [(name, F.max, value) for name, value in maxima.items()]

    # Only groups that span several buckets have carry-over values, so this table stays small.
    carry_over = (
        bucketed.groupBy(*keys, BUCKET_COL)
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in agg_specs))
        .select(
            *keys,
            BUCKET_COL,
            F.count("*").over(preceding_buckets).alias("_earlier"),
            *(
                agg_fn(name).over(preceding_buckets).alias(f"_{name}")
                for name, agg_fn, _ in agg_specs
            ),
        )
        .filter(F.col("_earlier") > 0)
    )
    local_aggs = bucketed.withColumns(
        {name: agg_fn(value).over(within_bucket) for name, agg_fn, value in agg_specs}
    )
    return local_aggs.join(carry_over, [*keys, BUCKET_COL], "left").select(
        *rows.columns,
        *((zero_if_null(name) + zero_if_null(f"_{name}")).alias(name) for name in sums),
        *(F.greatest(name, f"_{name}").alias(name) for name in maxima),
    )


def with_group_minimum(
    rows: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the minimum of `value_col` among the rows that share `key_col`.

    The minimum is joined back on a salted key, so no single task receives all rows of a group.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(value_col), F.lit(_NUM_SALTS)))
    minima = (
        salted.groupBy(key_col, "_salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(key_col)))
    )
    return salted.join(minima, [key_col, "_salt"]).select(*rows.columns, output_col)


def get_top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based `position`.

    Spark applies the limit in each task before the shuffle, so a hot key does not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def _preceding_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
