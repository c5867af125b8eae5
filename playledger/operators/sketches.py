"""Approximate aggregations using fixed-size sketches, which merge without shuffling raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.measures import total_value
from playledger.functions.times import utc_date

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_HLL_BITS = 14
# The rank error of a quantile is at most 1 / 2000 of the row count.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch of m counters overcounts by at most 3.5 / m of all items.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5

PERCENTILES = (25, 50, 90, 99)


def build_daily_visit_sketches(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots by day into a row count and a HyperLogLog sketch of profile ids."""
    return (
        snapshots.filter(F.col("parsed_at").isNotNull())
        .groupBy(utc_date("parsed_at").alias("visit_date"))
        .agg(
            F.count("*").alias("snapshots"),
            F.hll_sketch_agg("profile_id", _HLL_BITS).alias("sketch"),
        )
    )


def estimate_distinct_profiles(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct profiles per day and over a trailing `days` window from daily sketches."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("visit_date", "age").alias("visit_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("snapshots"))).alias("snapshots"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "profiles_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"profiles_{days}_days"
            ),
        )
        .filter(F.col("snapshots").isNotNull())
    )


def estimate_value_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate `total_value` percentiles per run. Each estimate is a value observed in that run."""
    probabilities = [percentile / 100 for percentile in percentiles]
    # The quantile sketch uses doubles, which represent whole cents exactly.
    cents = (total_value() * 100).cast("bigint")
    quantiles = (
        snapshots.filter(total_value().isNotNull())
        .groupBy("session_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.percentile_approx(cents, probabilities, _QUANTILE_ACCURACY).alias(
                "cents"
            ),
        )
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "cents"))
    return quantiles.select("*", by_percentile.alias("percentile", "amount")).select(
        "session_id",
        "percentile",
        "snapshots",
        (F.col("amount").cast("decimal(13,0)") / 100)
        .cast("decimal(11,2)")
        .alias("total_value"),
    )


def estimate_frequent_games(
    game_mentions: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find games making up at least `min_share` of the `explode_game_lists` output, in one pass.

    `mentions` never undercounts, and overcounts by at most `max_error` of `total_mentions`. No
    qualifying game is missed, and none below `min_share - max_error` is reported.
    """
    num_counters = int(_FREQUENT_ITEMS_ERROR_FACTOR / max_error) + 1
    top_k = int(1 / (min_share - max_error)) + 1
    summary = game_mentions.filter(F.col("app_id").isNotNull()).agg(
        F.expr(f"approx_top_k(app_id, {top_k}, {num_counters})").alias("top"),
        F.count("*").alias("total_mentions"),
    )
    estimates = summary.select(
        F.inline("top").alias("app_id", "mentions"), "total_mentions"
    )
    return estimates.filter(F.col("mentions") / F.col("total_mentions") >= min_share)
