"""Arithmetic on snapshot measures. Monetary values stay decimal so that sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default account level when the level endpoint returns no usable value.
FALLBACK_LEVEL = 10

MONEY_SUM_TYPE = "decimal(24,2)"
# Wide enough for any measure, so that levels, counts and amounts can share a column.
MEASURE_TYPE = "decimal(12,2)"


def total_value() -> Column:
    """Return library value plus inventory value, or null if either is null."""
    return F.col("library_value") + F.col("inventory_value")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, preserving the column's type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_SUM_TYPE)


def exact_mean(total: Column, count: Column) -> Column:
    """Return the mean to two decimals, rounding half away from zero, or 0 if `count` is 0.

    `avg` uses a double internally, which would round a mean of exactly 1.005 to 1.00.
    """
    return zero_if_null(
        F.try_divide(total.cast("decimal(20,0)"), count).cast(MEASURE_TYPE)
    )


def is_placeholder() -> Column:
    """Check whether a snapshot has only the fallback values written during an outage. Never null."""
    return (
        F.col("account_level").eqNullSafe(FALLBACK_LEVEL)
        & F.col("games_count").eqNullSafe(0)
        & F.col("library_value").eqNullSafe(0)
        & F.col("inventory_value").eqNullSafe(0)
    )
