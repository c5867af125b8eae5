"""Jobs that analyze per-account and aggregate trends across sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import histories, runs, trends
from playledger.sources.store import TableReader


def compare_sessions(
    spark: SparkSession,
    tables_dir: str,
    before_id: int | None = None,
    after_id: int | None = None,
) -> DataFrame:
    """Compare two sessions profile by profile.

    `after_id` defaults to the latest successful session. `before_id` defaults to the other
    successful session with the most snapshots, which gives the most complete baseline. Returns
    an empty DataFrame if there are not two sessions to compare.
    """
    tables = TableReader(spark, tables_dir)
    snapshots = tables.snapshots
    candidates = runs.build_successful_timeline(tables.sessions)
    if after_id is None:
        after_id = candidates.agg(F.max_by("session_id", "run_no")).first()[0]
    if before_id is None:
        other_sessions = candidates.filter(F.col("session_id") != after_id)
        counts = other_sessions.join(
            snapshots.groupBy("session_id").count(), "session_id", "left"
        )
        before_id = counts.agg(
            F.max_by("session_id", F.struct("count", "session_id"))
        ).first()[0]
    if before_id is None or after_id is None:
        snapshots = snapshots.limit(0)
    return trends.compare_sessions(snapshots, before_id, after_id)


def session_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down the value change between sessions by accounts that joined, left or changed."""
    tables = TableReader(spark, tables_dir)
    return trends.compute_session_turnover(tables.sessions, tables.snapshots)


def daily_portfolio_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily total value of all tracked accounts, forward-filling unobserved ones."""
    tables = TableReader(spark, tables_dir)
    return trends.compute_daily_portfolio(tables.snapshots, tables.sessions)


def monthly_top_movers(
    spark: SparkSession, tables_dir: str, limit: int = trends.TOP_MOVERS
) -> DataFrame:
    """Return the accounts with the largest value gains and losses in each month."""
    tables = TableReader(spark, tables_dir)
    return trends.find_monthly_top_movers(
        tables.snapshots, tables.sessions, tables.profiles, limit
    )


def country_month_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate accounts, levels and values by month and country, including all subtotals."""
    tables = TableReader(spark, tables_dir)
    return trends.build_country_month_rollup(
        tables.snapshots, tables.sessions, tables.profiles
    )


def cohort_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute retention and value for cohorts of accounts grouped by the month first seen."""
    tables = TableReader(spark, tables_dir)
    return trends.compute_cohort_values(
        tables.profiles, tables.snapshots, tables.sessions
    )


def current_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all accounts by their latest known value, overall and within their country."""
    tables = TableReader(spark, tables_dir)
    return trends.build_leaderboard(tables.profiles, tables.snapshots, tables.sessions)


def profile_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each profile's change log: the measures that differ from its previous session."""
    tables = TableReader(spark, tables_dir)
    return histories.build_change_log(tables.snapshots, tables.sessions)


def profile_attribute_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return nickname and country history as validity intervals (SCD Type 2).

    The profiles table overwrites these attributes, so they are rebuilt from the observations.
    """
    return histories.build_attribute_versions(
        TableReader(spark, tables_dir).observations
    )


def profile_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how regularly each account is observed, and flag those not seen for 30 days."""
    tables = TableReader(spark, tables_dir)
    return histories.coverage(tables.profiles, tables.snapshots, tables.sessions)


def repair_placeholder_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find placeholder values stored during outages, and propose forward-filled replacements."""
    tables = TableReader(spark, tables_dir)
    return histories.forward_fill_placeholders(tables.snapshots, tables.sessions)


def forecast_profile_values(
    spark: SparkSession, tables_dir: str, days_ahead: int = histories.FORECAST_DAYS
) -> DataFrame:
    """Forecast value by linear regression for each account seen at three or more timestamps."""
    tables = TableReader(spark, tables_dir)
    return histories.forecast_values(tables.snapshots, tables.sessions, days_ahead)
