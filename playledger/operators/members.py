"""Per-run account views that join historical measures to current profile attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.formats import country_label, format_money, null_if_empty
from playledger.functions.measures import MEASURE_TYPE, total_value
from playledger.operators.merges import profile_keys
from playledger.operators.ordering import add_row_number
from playledger.schemas import PROFILES

_KEY_COLUMNS = ["session_id", "profile_id"]
_CHART_COLUMNS = ["library_value", "inventory_value", "games_count"]


def session_members(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join each snapshot to all current columns of its profile."""
    return _join_profiles(_select_measures(snapshots), profiles)


def ranked_members(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return `session_members` with a `position` per run by descending total value, nulls first.

    Of the profile columns, only the account id (the tie-breaker) goes through the sort. The wide
    string columns are joined afterwards.
    """
    measures = _select_measures(snapshots).join(profile_keys(profiles), "profile_id")
    order = [F.desc_nulls_first("total_value"), "account_id"]
    ranked = add_row_number(measures, ["session_id"], order, "position").drop(
        "account_id"
    )
    members = _join_profiles(ranked, profiles)
    return members.select(
        *_KEY_COLUMNS, "position", *members.drop(*_KEY_COLUMNS, "position").columns
    )


def country_distribution(members: DataFrame) -> DataFrame:
    """Return the count and share of each run's accounts by country."""
    counts = members.groupBy("session_id", country_label().alias("country")).agg(
        F.count("*").alias("accounts")
    )
    session_total = F.sum("accounts").over(Window.partitionBy("session_id"))
    return counts.withColumn("share", F.col("accounts") / session_total)


def account_series(members: DataFrame) -> DataFrame:
    """Select a run's bar chart data: library value, inventory value and game count by nickname."""
    return members.select(*_KEY_COLUMNS, "nickname", *_CHART_COLUMNS)


def account_metrics(members: DataFrame) -> DataFrame:
    """Unpivot the `account_series` columns into one row per `metric`."""
    value_cols = [F.col(name).cast(MEASURE_TYPE).alias(name) for name in _CHART_COLUMNS]
    unpivoted = members.unpivot(
        [*_KEY_COLUMNS, "nickname"], value_cols, "metric", "value"
    )
    return unpivoted.select(*_KEY_COLUMNS, "metric", "nickname", "value")


def account_cards(members: DataFrame) -> DataFrame:
    """Format each account's details for display on the run page."""
    return members.select(
        *_KEY_COLUMNS,
        "account_id",
        "nickname",
        country_label().alias("country"),
        null_if_empty("avatar_url").alias("avatar_url"),
        "profile_url",
        "snapshot_level",
        "games_count",
        format_money("library_value").alias("library_text"),
        format_money("inventory_value").alias("inventory_text"),
        format_money("total_value").alias("total_text"),
    )


def _select_measures(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        *_KEY_COLUMNS,
        F.col("account_level").alias("snapshot_level"),
        "games_count",
        "library_value",
        "inventory_value",
        total_value().alias("total_value"),
        "parsed_at",
        F.col("status").alias("snapshot_status"),
        "error_message",
    )


def _join_profiles(measures: DataFrame, profiles: DataFrame) -> DataFrame:
    current_profiles = PROFILES.conform(profiles).withColumnRenamed("id", "profile_id")
    non_key_cols = [
        name
        for name in current_profiles.columns + measures.columns
        if name not in _KEY_COLUMNS
    ]
    return measures.join(current_profiles, "profile_id").select(
        *_KEY_COLUMNS, *non_key_cols
    )
