"""Operators for opening, counting, closing and ordering runs.

The sessions table has one row per run regardless of how many accounts are tracked. It is the only
table that the jobs sort globally or whose ids they collect to the driver.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.functions.measures import total_value
from playledger.functions.times import compact_time, display_time
from playledger.schemas import FAILURES, SESSIONS

COUNTERS = ["total_profiles", "successful_profiles", "failed_profiles"]


def open_sessions(sessions: DataFrame, inputs: DataFrame) -> DataFrame:
    """Append a pending session, flagged as `opened`, for each new run in `inputs`."""
    new_sessions = (
        inputs.groupBy(F.col("session_id").alias("id"))
        .agg(F.min("parse_time").alias("parse_time"))
        .join(sessions, "id", "anti")
        .withColumns(
            {
                "parse_time_display": display_time("parse_time"),
                "timestamp_str": compact_time("parse_time"),
                "created_at": F.col("parse_time"),
                "updated_at": F.col("parse_time"),
                "opened": F.lit(True),
            }
        )
    )
    existing_sessions = SESSIONS.conform(sessions).withColumn("opened", F.lit(False))
    return existing_sessions.unionByName(SESSIONS.conform(new_sessions, "opened"))


def split_outcomes(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split observations into successes (all columns) and failed inputs with their error codes."""
    is_success = F.col("success")
    return observations.filter(is_success), FAILURES.conform(
        observations.filter(~is_success)
    )


def derive_final_status() -> Column:
    """Derive a run's status from its counters: `success` if any input succeeded, else `failed`."""
    return F.when(F.col("successful_profiles") > 0, "success").otherwise("failed")


def count_outcomes(observations: DataFrame) -> DataFrame:
    """Compute each run's counters, status and end time. Expects deduplicated observations."""
    counts = observations.groupBy("session_id").agg(
        F.count("*").alias("total_profiles"),
        F.count_if("success").alias("successful_profiles"),
        F.count_if(~F.col("success")).alias("failed_profiles"),
        F.max("parsed_at").alias("updated_at"),
    )
    return counts.select(
        "session_id", *COUNTERS, derive_final_status().alias("status"), "updated_at"
    )


def close_sessions(sessions: DataFrame, counts: DataFrame) -> DataFrame:
    """Update sessions with the output of `count_outcomes` and flag the matched ones as `closed`."""
    update_columns = [*COUNTERS, "status", "updated_at"]
    outcomes = counts.select(
        F.col("session_id").alias("id"), F.struct(*update_columns).alias("outcome")
    )
    outcome = F.col("outcome")
    is_closed = outcome.isNotNull()
    merged = sessions.join(outcomes, "id", "left").withColumns(
        {
            name: F.when(is_closed, outcome[name]).otherwise(F.col(name))
            for name in update_columns
        }
    )
    return SESSIONS.conform(merged.withColumn("closed", is_closed), "closed")


def cast_counters_to_int() -> dict[str, Column]:
    """Cast the store's 64-bit counters to the 32-bit integers used by the dashboard tables."""
    return {name: F.col(name).cast("int") for name in COUNTERS}


def collect_session_ids(df: DataFrame, column: str = "session_id") -> list[int]:
    """Collect the distinct session ids in `df` as a sorted list."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def create_session_ids_df(
    spark: SparkSession, session_ids: Collection[int]
) -> DataFrame:
    """Create a DataFrame with one row per session id; the inverse of `collect_session_ids`."""
    id_array = F.lit(list(session_ids)).cast("array<bigint>")
    return spark.range(1, numPartitions=1).select(
        F.explode(id_array).alias("session_id")
    )


def session_filter(session_ids: Collection[int], column: str = "session_id") -> Column:
    """Build a pushdown predicate so the scan prunes the partitions and row groups of other runs."""
    literals = ", ".join(f"{session_id:d}L" for session_id in session_ids)
    return F.expr(f"{column} IN ({literals})") if session_ids else F.lit(False)


def newest_first_order() -> list[Column]:
    """Return the sort order for session lists and histories. A null time sorts as the newest."""
    return [F.desc_nulls_first("parse_time"), F.desc("session_id")]


def build_timeline(sessions: DataFrame) -> DataFrame:
    """Assign a 1-based `run_no` to runs with a non-null `parse_time`, ordered by time, then id."""
    run_no = F.row_number().over(Window.orderBy("parse_time", "id"))
    return sessions.filter(F.col("parse_time").isNotNull()).select(
        F.col("id").alias("session_id"), "parse_time", run_no.alias("run_no")
    )


def build_successful_timeline(sessions: DataFrame) -> DataFrame:
    """Build the timeline from successful runs only."""
    return build_timeline(sessions.filter(F.col("status") == "success"))


def join_snapshots_to_timeline(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Inner join snapshots to the run timeline, adding `parse_time` and `run_no`."""
    return snapshots.join(build_timeline(sessions), "session_id")


def get_snapshots_with_value(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the snapshots with a non-null `total_value`, joined to the run timeline."""
    with_value = snapshots.withColumn("total_value", total_value())
    return join_snapshots_to_timeline(
        with_value.filter(F.col("total_value").isNotNull()), sessions
    )
