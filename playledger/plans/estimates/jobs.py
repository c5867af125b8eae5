"""Approximation and machine learning jobs. Tests assert error bounds rather than exact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.models import anomalies, levels, recommendations, segments
from playledger.operators import decoding, similarity, sketches
from playledger.scratch import new_scratch_path
from playledger.sources.store import TableReader
from playledger.sources.versions import publish


def approx_tracked_profiles(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct accounts observed per day and over a trailing 30-day window.

    The sketches written to `daily_visits` can be merged for any other period without rereading
    the snapshots.
    """
    daily_sketches = sketches.build_daily_visit_sketches(
        TableReader(spark, tables_dir).snapshots
    )
    published_sketches = publish(
        daily_sketches, output or new_scratch_path(spark, "sketches"), "daily_visits"
    )
    return sketches.estimate_distinct_profiles(published_sketches)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the lower quartile, median and upper percentiles of account value for each run."""
    return sketches.estimate_value_quantiles(TableReader(spark, tables_dir).snapshots)


def approx_frequent_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find games making up at least 0.5% of all game entries in raw responses, retries included."""
    responses = TableReader(spark, tables_dir).answers("games").select("body")
    return sketches.estimate_frequent_games(
        decoding.explode_game_lists(decoding.parse_game_lists(responses))
    )


def similar_libraries(
    spark: SparkSession, tables_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find account pairs with near-duplicate libraries, such as alternate or farmed accounts."""
    return similarity.find_similar_libraries(
        TableReader(spark, tables_dir).ownership, threshold
    )


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster accounts into six segments by level, library size and inventory value."""
    return segments.segment_profiles(TableReader(spark, tables_dir).snapshots)


def estimate_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict levels from library and inventory features to improve on the fixed fallback of 10."""
    return levels.estimate_levels(TableReader(spark, tables_dir).snapshots)


def recommend_games(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Recommend games for each account, holding out its newest game to measure the hit rate."""
    return recommendations.recommend_with_hold_out(
        TableReader(spark, tables_dir).ownership, limit
    )


def unusual_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank accounts by history anomalies that suggest they were hijacked, sold or farmed."""
    tables = TableReader(spark, tables_dir)
    return anomalies.rank_anomalous_profiles(
        tables.snapshots, tables.sessions, tables.profiles
    )
