"""Data quality checks that apply relational database constraints to whole tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.constraints import (
    Rules,
    amount_rules,
    violated_rules,
    first_violated_rule,
    length_rules,
    observation_rules,
    profile_rules,
    required_rules,
    status_rules,
)
from playledger.functions.measures import zero_if_null
from playledger.operators.runs import COUNTERS, derive_final_status
from playledger.schemas import (
    GAMES,
    INPUT_KEY,
    OWNERSHIP,
    PROFILES,
    SESSIONS,
    SNAPSHOTS,
    TableSpec,
)


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Return the successful observations that satisfy the store's column constraints."""
    return observations.filter(
        F.col("success") & first_violated_rule(observation_rules()).isNull()
    )


def find_invalid_observations(observations: DataFrame) -> DataFrame:
    """Return deduplicated successful observations that fail validation, with their `reasons`."""
    rules = observation_rules()
    invalid_df = observations.filter(
        F.col("success") & first_violated_rule(rules).isNotNull()
    )
    return invalid_df.dropDuplicates(INPUT_KEY).withColumn(
        "reasons", violated_rules(rules)
    )


def mark_invalid_as_failed(observations: DataFrame) -> DataFrame:
    """Mark successful observations that violate a constraint as failed with `invalid_value`."""
    is_invalid = F.col("success") & first_violated_rule(observation_rules()).isNotNull()
    error_code = F.when(is_invalid, "invalid_value").otherwise(F.col("error_code"))
    return observations.withColumns(
        {"success": F.col("success") & ~is_invalid, "error_code": error_code}
    )


def check_imports(
    imports: DataFrame, sessions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Deduplicate the lines of a dump, apply the store's defaults and add rejection `reasons`.

    Nulls in a dump are treated as omitted values. Amounts are rounded to cents before validation.
    """
    defaults = {
        name: F.coalesce(name, F.lit(value))
        for name, value in SNAPSHOTS.defaults.items()
    }
    for name in ("library_value", "inventory_value"):
        defaults[name] = F.round(defaults[name], 2)
    known_sessions = sessions.select(F.col("id").alias("_session"), "parse_time")
    known_profiles = profiles.select(F.col("id").alias("_profile"))
    lines = (
        imports.dropDuplicates(["line_no"])
        .join(known_sessions, F.col("session_id") == F.col("_session"), "left")
        .join(known_profiles, F.col("profile_id") == F.col("_profile"), "left")
        .withColumns({**defaults, "parsed_at": F.coalesce("parsed_at", "parse_time")})
    )
    rules = {
        "missing_session": F.col("session_id").isNull(),
        "missing_profile": F.col("profile_id").isNull(),
        "unknown_session": F.col("session_id").isNotNull() & F.col("_session").isNull(),
        "unknown_profile": F.col("profile_id").isNotNull() & F.col("_profile").isNull(),
        "level_range": _overflows_int32("account_level"),
        "count_range": _overflows_int32("games_count"),
        **amount_rules(),
        **status_rules(),
    }
    return lines.select(*imports.columns, violated_rules(rules).alias("reasons"))


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], position_column: str
) -> DataFrame:
    """Return the keys that appear in more than one row, ignoring keys that contain a null.

    `distinct_rows` counts distinct `position_column` values; 1 means the row was just redelivered.
    """
    return (
        df.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(position_column).alias("distinct_rows"),
            F.max(position_column).alias("last_position"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_orphaned_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return each `foreign_key` value missing from `parent_df`, with its orphaned row count.

    Aggregating before the join leaves one row per id, so hot keys cannot skew it.
    """
    return (
        child_df.filter(F.col(foreign_key).isNotNull())
        .groupBy(F.col(foreign_key).alias("missing_id"))
        .agg(F.count("*").alias("orphan_rows"))
        .join(parent_df.select(F.col("id").alias("missing_id")), "missing_id", "anti")
    )


def build_column_rules(table: TableSpec) -> Rules:
    """Build the not-null, length, range and status rules for a stored table."""
    rules = {
        SESSIONS: {
            **length_rules("parse_time_display", "timestamp_str"),
            **status_rules(),
        },
        PROFILES: profile_rules(),
        SNAPSHOTS: {**amount_rules(), **status_rules()},
        GAMES: {**required_rules("app_id", "game_name"), **length_rules("game_name")},
        OWNERSHIP: {},
    }
    primary_key = table.unique_keys[0]
    return {**required_rules(*primary_key), **rules[table]}


def find_invalid_rows(table: TableSpec, df: DataFrame) -> DataFrame:
    """Return the rows that violate the table's column rules, with their `reasons`."""
    rules = build_column_rules(table)
    invalid_df = df.filter(first_violated_rule(rules).isNotNull())
    return invalid_df.withColumn("reasons", violated_rules(rules))


def build_constraint_report(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count the rows that violate each column rule, unique key and foreign key."""

    def select_violations(
        table: TableSpec, df: DataFrame, rule: Column, count: Column
    ) -> DataFrame:
        return df.select(F.lit(table.name), rule, count).toDF(
            "table_name", "rule", "count"
        )

    violations = []
    for table, df in tables.items():
        violations.append(
            select_violations(
                table, find_invalid_rows(table, df), F.explode("reasons"), F.lit(1)
            )
        )
        for key in table.unique_keys:
            duplicates = (
                df.dropna(subset=list(key)).groupBy(*key).count().filter("count > 1")
            )
            violations.append(
                select_violations(
                    table, duplicates, F.lit(f"unique_{'_'.join(key)}"), F.col("count")
                )
            )
        for column, parent in table.foreign_keys.items():
            orphans = find_orphaned_keys(df, column, tables[parent])
            violations.append(
                select_violations(
                    table, orphans, F.lit(f"known_{column}"), F.col("orphan_rows")
                )
            )
    by_rule = reduce(DataFrame.unionByName, violations).groupBy("table_name", "rule")
    return by_rule.agg(F.sum("count").alias("broken_rows"))


def audit_counters(sessions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Audit each session's counters and status, reporting the first failed check or `ok`."""
    snapshot_counts = snapshots.groupBy("session_id").agg(
        F.count("*").alias("snapshots")
    )
    total, successful, failed = (F.col(name).cast("bigint") for name in COUNTERS)
    status = F.col("status")
    surplus = successful - zero_if_null("snapshots")
    rules = {
        "unfinished": status == "pending",
        "incomplete": status.isNull() | (total + successful + failed).isNull(),
        "bad_sum": successful + failed != total,
        "bad_status": status != derive_final_status(),
        "extra_snapshots": surplus < 0,
        "fewer_snapshots": surplus > 0,
    }
    return (
        sessions.withColumnRenamed("id", "session_id")
        .join(snapshot_counts, "session_id", "left")
        .select(
            "session_id",
            zero_if_null("snapshots").alias("snapshots"),
            surplus.alias("surplus"),
            F.coalesce(first_violated_rule(rules), F.lit("ok")).alias("finding"),
        )
    )


def _overflows_int32(column: str) -> Column:
    return ~F.col(column).between(-(2**31), 2**31 - 1)
