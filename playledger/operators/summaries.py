"""Per-run, per-profile and global aggregates, and the lists and headers derived from them."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.formats import fill_template, level_text, format_money
from playledger.functions.measures import (
    MONEY_SUM_TYPE,
    exact_mean,
    money_sum,
    zero_if_null,
    total_value,
)
from playledger.functions.times import utc_date
from playledger.operators import erasure
from playledger.operators.runs import (
    COUNTERS,
    session_filter,
    newest_first_order,
    collect_session_ids,
    create_session_ids_df,
)
from playledger.schemas import PROFILES, SESSIONS

DIGEST_LENGTH = 5


def compute_session_totals(sessions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshot metrics per session. Nulls are ignored and empty aggregates are 0."""
    metrics = {
        "snapshots": F.count("*"),
        "total_games": F.sum("games_count"),
        "avg_level": exact_mean(F.sum("account_level"), F.count("account_level")),
        "total_library_value": money_sum("library_value"),
        "total_inventory_value": money_sum("inventory_value"),
        "grand_total_value": money_sum(total_value()),
    }
    totals = snapshots.groupBy("session_id").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    session_attributes = sessions.select(
        F.col("id").alias("session_id"),
        "parse_time",
        utc_date("parse_time").alias("parse_date"),
        "parse_time_display",
        *COUNTERS,
        "status",
    )
    return session_attributes.join(totals, "session_id", "left").withColumns(
        {name: zero_if_null(name) for name in metrics}
    )


def with_country_count(
    totals: DataFrame, snapshots: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add `countries_count`, the number of distinct current countries of a session's accounts.

    Computed separately from the totals so that the profile join needs only two ids per snapshot.
    """
    countries = profiles.select(F.col("id").alias("profile_id"), "country")
    counts = (
        snapshots.join(countries.filter(F.col("country").isNotNull()), "profile_id")
        .groupBy("session_id")
        .agg(F.count_distinct("country").alias("countries_count"))
    )
    return totals.join(counts, "session_id", "left").fillna(0, "countries_count")


def session_summary(
    sessions: DataFrame, snapshots: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Summarize each run's counters, country and game counts, average level and total values."""
    return with_country_count(
        compute_session_totals(sessions, snapshots), snapshots, profiles
    ).select(
        "session_id",
        "parse_time",
        "parse_date",
        "parse_time_display",
        *COUNTERS,
        "status",
        "countries_count",
        "total_games",
        "avg_level",
        "total_library_value",
        "total_inventory_value",
        "grand_total_value",
    )


def filter_latest_runs(
    sessions: DataFrame, snapshots: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to the latest `limit` runs so that older history is never scanned."""
    runs = sessions.withColumn("session_id", F.col("id"))
    is_recent = session_filter(
        collect_session_ids(runs.orderBy(*newest_first_order()).limit(limit))
    )
    return runs.filter(is_recent).drop("session_id"), snapshots.filter(is_recent)


def with_position(totals: DataFrame) -> DataFrame:
    """Sort runs newest first and prepend a 1-based `position` column."""
    position = F.row_number().over(Window.orderBy(*newest_first_order()))
    return totals.select(position.alias("position"), "*").orderBy("position")


def session_headers(totals: DataFrame) -> DataFrame:
    """Select the metrics shown in the header of each run's page."""
    return totals.select(
        "session_id",
        "parse_time_display",
        "total_profiles",
        "successful_profiles",
        "total_games",
        *_formatted_metric_columns(),
    )


def build_sessions_overview(totals: DataFrame) -> DataFrame:
    """Build the overview table of runs, sorted newest first."""
    return with_position(totals).select(
        "position",
        "session_id",
        "parse_time",
        "parse_time_display",
        *COUNTERS,
        "total_games",
        *_formatted_metric_columns(),
        "grand_total_value",
    )


def build_session_labels(totals: DataFrame) -> DataFrame:
    """Build a one-line `label` per run, and a `digest` with cents for the latest few runs."""
    counters = ["successful_profiles", "total_profiles"]
    label = fill_template(
        "{} | ✅ {}/{} | 💰 {}",
        "parse_time_display",
        *counters,
        format_money("grand_total_value", 0),
    )
    digest = fill_template(
        "✅ {}/{} | 💰 {}", *counters, format_money("grand_total_value")
    )
    return with_position(totals).select(
        "position",
        "session_id",
        "parse_time",
        "status",
        "grand_total_value",
        label.alias("label"),
        F.when(F.col("position") <= DIGEST_LENGTH, digest).alias("digest"),
    )


def compute_global_stats(
    sessions: DataFrame, snapshots: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute one row of global totals. Sums count an account once per run; empty sums are null."""
    totals = snapshots.agg(
        F.count("*").alias("total_snapshots"),
        F.sum("games_count").alias("total_games"),
        F.sum(total_value()).cast(MONEY_SUM_TYPE).alias("total_value"),
    )
    return totals.select(
        profiles.agg(F.count("*")).scalar().alias("total_profiles"),
        sessions.agg(F.count("*")).scalar().alias("total_sessions"),
        "total_snapshots",
        sessions.agg(F.max("parse_time")).scalar().alias("last_parse"),
        "total_games",
        "total_value",
    )


def compute_profile_totals(
    sessions: DataFrame, snapshots: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each profile's snapshot count, value and last run time for replica reconciliation."""
    session_times = sessions.selectExpr("id AS session_id", "parse_time")
    totals = (
        snapshots.join(session_times, "session_id", "left")
        .groupBy("profile_id")
        .agg(
            F.count("*").alias("snapshots"),
            money_sum(total_value()).alias("total_value"),
            F.max("parse_time").alias("last_parse"),
        )
    )
    profile_attributes = profiles.selectExpr(
        "id AS profile_id", "account_id", "nickname", "country", "last_updated"
    )
    return profile_attributes.join(totals, "profile_id", "left").fillna(
        0, ["snapshots", "total_value"]
    )


def build_run_inventory(
    sessions: DataFrame,
    snapshots: DataFrame,
    failures: DataFrame,
    reported_ids: Collection[int],
) -> DataFrame:
    """List what exists for each run: session row, snapshots, failed inputs and report."""
    source_dfs = [
        sessions.select(F.col("id").alias("session_id"), F.lit(True).alias("stored")),
        snapshots.groupBy("session_id").agg(
            F.count("*").alias("snapshots"),
            money_sum(total_value()).alias("total_value"),
        ),
        failures.groupBy("session_id").agg(F.count("*").alias("failed_inputs")),
        create_session_ids_df(sessions.sparkSession, reported_ids).withColumn(
            "has_report", F.lit(True)
        ),
    ]
    joined = reduce(lambda acc, df: acc.join(df, "session_id", "full"), source_dfs)
    return joined.fillna(False).fillna(0)


def refresh_summary(
    summary: DataFrame,
    sessions: DataFrame,
    snapshots: DataFrame,
    profiles: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Apply erasure requests to a `session_summary`, given the pre-erasure summary and tables.

    Only runs that contain an erased profile's snapshot are recomputed and flagged as `refreshed`.
    """
    erased_profiles = erasure.targets(requests, PROFILES, "profile_id")
    erased_sessions = erasure.targets(requests, SESSIONS, "session_id")
    is_affected = session_filter(
        collect_session_ids(snapshots.join(erased_profiles, "profile_id", "semi"))
    )
    remaining_snapshots = snapshots.filter(is_affected).join(
        erased_profiles, "profile_id", "anti"
    )
    recomputed = session_summary(sessions, remaining_snapshots, profiles).filter(
        is_affected
    )
    return (
        recomputed.unionByName(summary.filter(~is_affected).select(recomputed.columns))
        .join(erased_sessions, "session_id", "anti")
        .withColumn("refreshed", is_affected)
    )


def _formatted_metric_columns() -> list[Column]:
    return [
        level_text(F.col("avg_level")).alias("level_text"),
        format_money("grand_total_value").alias("value_text"),
    ]
