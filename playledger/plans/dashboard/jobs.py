"""Jobs that query and publish dashboard data: run lists, run pages and profile histories."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import histories, lookups, members, runs, summaries
from playledger.schemas import MEASURES
from playledger.scratch import new_scratch_path
from playledger.session import run_concurrently
from playledger.sources.store import TableReader
from playledger.sources.versions import publish

START_PAGE_RUNS = 50
OVERVIEW_RUNS = 100


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the main per-run summary: counters, countries, games, average level and values."""
    return _build_summary(TableReader(spark, tables_dir)).withColumns(
        runs.cast_counters_to_int()
    )


def session_by_id(
    spark: SparkSession, tables_dir: str, session_id: int | None = None
) -> DataFrame:
    """Return the summary of one run, defaulting to the successful run with the highest id."""
    tables = TableReader(spark, tables_dir)
    return _build_summary(tables).filter(
        F.col("session_id") == _resolve_session_id(tables, session_id)
    )


def session_header(
    spark: SparkSession, tables_dir: str, session_id: int | None = None
) -> DataFrame:
    """Return the header metrics for a run's page, using the same default as `session_by_id`."""
    tables = TableReader(spark, tables_dir)
    headers = summaries.session_headers(
        summaries.compute_session_totals(tables.sessions, tables.snapshots)
    )
    header = headers.filter(
        F.col("session_id") == _resolve_session_id(tables, session_id)
    )
    counter_casts = runs.cast_counters_to_int()
    return header.select(*(counter_casts.get(name, name) for name in header.columns))


def recent_sessions(
    spark: SparkSession, tables_dir: str, limit: int = OVERVIEW_RUNS
) -> DataFrame:
    """Return summaries of the latest runs regardless of status, newest first."""
    tables = TableReader(spark, tables_dir)
    sessions, snapshots = summaries.filter_latest_runs(
        tables.sessions, tables.snapshots, limit
    )
    summary = summaries.session_summary(sessions, snapshots, tables.profiles)
    return summary.orderBy(*runs.newest_first_order())


def sessions_overview(
    spark: SparkSession, tables_dir: str, limit: int = OVERVIEW_RUNS
) -> DataFrame:
    """Return an overview of the latest runs, with level and value formatted for display."""
    overview = summaries.build_sessions_overview(
        _compute_latest_totals(TableReader(spark, tables_dir), limit)
    )
    return overview.withColumns(runs.cast_counters_to_int())


def value_trend(
    spark: SparkSession, tables_dir: str, limit: int = OVERVIEW_RUNS
) -> DataFrame:
    """Return line chart data of total value over time for the latest runs, oldest first."""
    totals = _compute_latest_totals(TableReader(spark, tables_dir), limit)
    points = totals.select("session_id", "parse_time", "grand_total_value")
    return points.orderBy("parse_time", "session_id")


def global_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a single row of totals for the whole store."""
    tables = TableReader(spark, tables_dir)
    return summaries.compute_global_stats(
        tables.sessions, tables.snapshots, tables.profiles
    )


def session_profiles(
    spark: SparkSession, tables_dir: str, session_id: int | None = None
) -> DataFrame:
    """Rank accounts by total value within one or all runs, including their current attributes."""
    tables = TableReader(spark, tables_dir)
    return members.ranked_members(
        _get_session_snapshots(tables, session_id), tables.profiles
    )


def country_distribution(
    spark: SparkSession, tables_dir: str, session_id: int | None = None
) -> DataFrame:
    """Return pie chart data for one or all runs: account count and share per country."""
    return members.country_distribution(
        _get_session_members(TableReader(spark, tables_dir), session_id)
    )


def account_metrics(
    spark: SparkSession, tables_dir: str, session_id: int | None = None
) -> DataFrame:
    """Return each account's library value, inventory value and game count for the bar charts.

    Covers all runs unless `session_id` is given.
    """
    return members.account_metrics(
        _get_session_members(TableReader(spark, tables_dir), session_id)
    )


def find_profiles_by_account(
    spark: SparkSession, tables_dir: str, account_id: str | DataFrame | None = None
) -> DataFrame:
    """Look up profiles by platform account id and return their attributes and latest snapshot.

    Accepts a single id or a DataFrame with an `account_id` column. Defaults to all staged ids.
    """
    tables = TableReader(spark, tables_dir)
    requested_ids = account_id
    profiles = tables.profiles
    if account_id is None:
        requested_ids = tables.observations
    elif isinstance(account_id, str):
        requested_ids = spark.range(1, numPartitions=1).select(
            F.lit(account_id).alias("account_id")
        )
        profiles = profiles.filter(F.col("account_id") == account_id)
    return lookups.find_profiles(
        requested_ids, profiles, tables.snapshots, tables.sessions
    )


def profile_history(
    spark: SparkSession,
    tables_dir: str,
    profile_id: int | None = None,
    limit: int = histories.HISTORY_LENGTH,
    account_id: str | None = None,
) -> DataFrame:
    """Return the latest snapshots of one profile, defaulting to the one with the most snapshots.

    Identify the profile by the store's `profile_id` or the platform's `account_id`.
    """
    tables = TableReader(spark, tables_dir)
    if account_id is not None:
        matching_profiles = tables.profiles.filter(F.col("account_id") == account_id)
        profile_id = matching_profiles.agg(F.min("id")).first()[0]
    elif profile_id is None:
        snapshot_counts = tables.snapshots.groupBy("profile_id").count()
        top_profile = snapshot_counts.orderBy(F.desc("count"), "profile_id").first()
        profile_id = top_profile and top_profile.profile_id
    profile_snapshots = tables.snapshots.filter(F.col("profile_id") == profile_id)
    history = histories.recent_snapshots(profile_snapshots, tables.sessions, limit)
    return history.orderBy("position").select(
        "position",
        "profile_id",
        "session_id",
        "parse_time",
        "parse_time_display",
        *MEASURES,
        "total_value",
    )


def history_series(
    spark: SparkSession, tables_dir: str, limit: int = histories.HISTORY_LENGTH
) -> DataFrame:
    """Return line chart data for each profile's latest runs: level, games and the three values."""
    tables = TableReader(spark, tables_dir)
    history = histories.recent_snapshots(tables.snapshots, tables.sessions, limit)
    return histories.unpivot_history(history)


def publish_session_list(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the start page tables `session_list` and `store_totals`, and return `session_list`."""
    tables = TableReader(spark, tables_dir)
    output_dir = output or new_scratch_path(spark, "pages")
    labels = summaries.build_session_labels(
        _compute_latest_totals(tables, START_PAGE_RUNS)
    )
    session_list, _ = run_concurrently(
        spark,
        partial(publish, labels, output_dir, "session_list"),
        partial(publish, global_stats(spark, tables_dir), output_dir, "store_totals"),
    )
    return session_list


def publish_session_pages(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the page tables for every stored run and return the account cards.

    `session_headers` and `session_countries` are small. `session_cards` and `session_series` are
    partitioned by run, so loading a page does not scan the other runs.
    """
    tables = TableReader(spark, tables_dir)
    output_dir = output or new_scratch_path(spark, "pages")
    session_ids = tables.sessions.select(F.col("id").alias("session_id"))
    snapshots = tables.snapshots.join(session_ids, "session_id", "semi")
    accounts = members.session_members(snapshots, tables.profiles)
    headers = summaries.session_headers(
        summaries.compute_session_totals(tables.sessions, tables.snapshots)
    )
    publish_by_session = partial(publish, by_session=True)
    cards, *_ = run_concurrently(
        spark,
        partial(
            publish_by_session,
            members.account_cards(accounts),
            output_dir,
            "session_cards",
        ),
        partial(
            publish_by_session,
            members.account_series(accounts),
            output_dir,
            "session_series",
        ),
        partial(
            publish,
            members.country_distribution(accounts),
            output_dir,
            "session_countries",
        ),
        partial(publish, headers, output_dir, "session_headers"),
    )
    return cards


def publish_profile_histories(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write every profile's history page data to `profile_histories` and return the table.

    The only shuffle range-partitions by `profile_id`, so a profile lookup reads a single file.
    """
    tables = TableReader(spark, tables_dir)
    partitioned_snapshots = tables.snapshots.repartitionByRange("profile_id")
    history = histories.recent_snapshots(partitioned_snapshots, tables.sessions)
    return publish(
        history, output or new_scratch_path(spark, "pages"), "profile_histories"
    )


def refresh_session_summary(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write the `session_summary` table, then incrementally apply the delete requests to it.

    Rows for deleted runs are removed, and only runs with deleted snapshots are recomputed.
    """
    tables = TableReader(spark, tables_dir)
    output_dir = output or new_scratch_path(spark, "pages")
    source_tables = tables.sessions, tables.snapshots, tables.profiles
    summary = publish(
        summaries.session_summary(*source_tables), output_dir, "session_summary"
    )
    refreshed = summaries.refresh_summary(
        summary, *source_tables, tables.delete_requests
    )
    metric_cols = ["countries_count", "total_games", "avg_level", "grand_total_value"]
    return publish(refreshed, output_dir, "session_summary").select(
        "session_id", "refreshed", *metric_cols
    )


def _build_summary(tables: TableReader) -> DataFrame:
    return summaries.session_summary(tables.sessions, tables.snapshots, tables.profiles)


def _resolve_session_id(tables: TableReader, session_id: int | None) -> int | None:
    if session_id is not None:
        return session_id
    return (
        tables.sessions.filter(F.col("status") == "success").agg(F.max("id")).first()[0]
    )


def _compute_latest_totals(tables: TableReader, limit: int) -> DataFrame:
    sessions, snapshots = summaries.filter_latest_runs(
        tables.sessions, tables.snapshots, limit
    )
    return summaries.compute_session_totals(sessions, snapshots)


def _get_session_snapshots(tables: TableReader, session_id: int | None) -> DataFrame:
    if session_id is None:
        return tables.snapshots
    return tables.snapshots.filter(F.col("session_id") == session_id)


def _get_session_members(tables: TableReader, session_id: int | None) -> DataFrame:
    return members.session_members(
        _get_session_snapshots(tables, session_id), tables.profiles
    )
