"""Account history across runs.

The store holds at most one snapshot per run and profile, so a window over one profile's snapshots
is bounded by the number of runs. Observations have no such bound and are bucketed instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playledger.functions.measures import MEASURE_TYPE, is_placeholder, total_value
from playledger.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from playledger.operators import runs
from playledger.operators.decoding import PLACEHOLDER_COUNTRY
from playledger.operators.ordering import (
    BUCKET_COL,
    get_latest_rows,
    bucket_by_range,
    get_top_n_per_group,
    with_preceding_aggregates,
)
from playledger.schemas import MEASURES, OBSERVATION_ORDER

HISTORY_LENGTH = 50
STALE_AFTER_HOURS = 720
FORECAST_DAYS = 30


def history_window() -> WindowSpec:
    """Return a per-profile window over `join_snapshots_to_timeline` rows, oldest first."""
    return Window.partitionBy("profile_id").orderBy("run_no")


def latest_snapshots(snapshots: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the `snapshot_id` and `measures` of each profile's latest snapshot by `parsed_at`."""
    timestamped = snapshots.filter(F.col("parsed_at").isNotNull()).select(
        "profile_id", F.col("id").alias("snapshot_id"), "parsed_at", *measures
    )
    return get_latest_rows(timestamped, ["profile_id"], ["parsed_at", "snapshot_id"])


def recent_snapshots(
    snapshots: DataFrame, sessions: DataFrame, limit: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each profile's latest `limit` snapshots by run time, with their `position`."""
    run_times = sessions.select(
        F.col("id").alias("session_id"), "parse_time", "parse_time_display"
    )
    joined = snapshots.join(run_times, "session_id")
    return get_top_n_per_group(
        joined, ["profile_id"], runs.newest_first_order(), limit
    ).select(
        "profile_id",
        "position",
        F.col("id").alias("snapshot_id"),
        *run_times.columns,
        *MEASURES,
        total_value().alias("total_value"),
        "parsed_at",
        "status",
        "error_message",
    )


def unpivot_history(history: DataFrame) -> DataFrame:
    """Unpivot the measures and total value of `recent_snapshots` into one row per `metric`."""
    value_cols = [
        F.col(name).cast(MEASURE_TYPE).alias(name)
        for name in [*MEASURES, "total_value"]
    ]
    unpivoted = history.unpivot(
        ["profile_id", "session_id", "parse_time"], value_cols, "metric", "value"
    )
    return unpivoted.select("profile_id", "session_id", "metric", "parse_time", "value")


def build_change_log(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row for each measure that differs from the profile's previous snapshot."""

    def to_change_struct(name: str) -> Column:
        return F.struct(
            F.lag(name).over(history_window()).cast(MEASURE_TYPE).alias("old_value"),
            F.col(name).cast(MEASURE_TYPE).alias("new_value"),
        ).alias(name)

    id_cols = ["profile_id", "session_id", "parse_time"]
    changes = runs.join_snapshots_to_timeline(snapshots, sessions).select(
        *id_cols,
        F.lag("session_id").over(history_window()).alias("previous_session_id"),
        *map(to_change_struct, MEASURES),
    )
    return (
        changes.filter(F.col("previous_session_id").isNotNull())
        .unpivot([*id_cols, "previous_session_id"], MEASURES, "metric", "step")
        .select(
            "profile_id",
            "session_id",
            "metric",
            "parse_time",
            "previous_session_id",
            "step.*",
        )
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def forward_fill_placeholders(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each placeholder snapshot with the measures of the profile's previous valid one."""
    is_valid = (F.col("status") == "success") & ~is_placeholder()
    for name in MEASURES:
        is_valid &= F.col(name).isNotNull()
    source = F.struct(F.col("session_id").alias("source_session_id"), *MEASURES)
    running_window = history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_valid = F.last(F.when(~is_placeholder(), source), ignorenulls=True).over(
        running_window
    )
    return (
        runs.join_snapshots_to_timeline(
            snapshots.filter(is_valid | is_placeholder()), sessions
        )
        .withColumn("source", last_valid)
        .filter(is_placeholder())
        .select("profile_id", "session_id", "source.*")
    )


def coverage(
    profiles: DataFrame,
    snapshots: DataFrame,
    sessions: DataFrame,
    stale_after_hours: int = STALE_AFTER_HOURS,
) -> DataFrame:
    """Compute how regularly each profile appears in successful runs, and whether it is stale."""
    timeline = runs.build_successful_timeline(sessions)
    run_no = F.col("run_no").cast("bigint")
    skipped_runs = run_no - F.lag(run_no).over(history_window()) - 1
    streak_start = F.max(F.when(~F.col("skipped").eqNullSafe(0), run_no)).over(
        history_window()
    )
    profile_stats = (
        snapshots.join(timeline, "session_id")
        .withColumn("skipped", skipped_runs)
        .withColumn("streak", run_no - streak_start + 1)
        .groupBy("profile_id")
        .agg(
            F.count("*").alias("sessions_seen"),
            F.max("streak").alias("longest_streak"),
            F.max("skipped").alias("longest_gap"),
            F.max("run_no").alias("run_no"),
        )
    )
    newest_first = Window.orderBy(F.desc("run_no"))
    age_micros = micros_between("parse_time", F.max("parse_time").over(newest_first))
    recency = timeline.select(
        "run_no",
        F.col("parse_time").alias("last_seen"),
        (F.max(run_no).over(newest_first) - run_no).alias("missed_since"),
        (age_micros > stale_after_hours * MICROS_PER_HOUR).alias("stale"),
    )
    unseen_defaults = {
        "sessions_seen": 0,
        "longest_streak": 0,
        "longest_gap": 0,
        "stale": True,
    }
    return (
        profiles.select(F.col("id").alias("profile_id"))
        .join(
            profile_stats.join(recency, "run_no").drop("run_no"), "profile_id", "left"
        )
        .fillna(unseen_defaults)
    )


def forecast_values(
    snapshots: DataFrame, sessions: DataFrame, days_ahead: int = FORECAST_DAYS
) -> DataFrame:
    """Fit a least-squares trend to each profile's value and extrapolate it past its last snapshot.

    A trend requires at least three distinct timestamps. Everything is computed in one aggregation,
    with time measured in microseconds since the first run, which a double represents exactly.
    """
    time_window = Window.orderBy("parse_time")
    run_times = runs.build_timeline(sessions).select(
        "session_id",
        "parse_time",
        F.dense_rank().over(time_window).cast("bigint").alias("tick"),
        micros_between(F.min("parse_time").over(time_window), "parse_time").alias(
            "micros"
        ),
    )
    valid_snapshots = snapshots.filter(~is_placeholder() & total_value().isNotNull())
    points = valid_snapshots.join(run_times, "session_id")

    tick = F.col("tick")
    first = F.min("tick")
    last = F.max("tick")
    # sum((tick - first) * (last - tick)) is positive iff a third timestamp lies between the two.
    spread = (
        (first + last) * F.sum(tick) - F.sum(tick * tick) - F.count("*") * first * last
    )
    slope = F.regr_slope(total_value(), "micros")
    offset_from_mean = F.max("micros") + days_ahead * MICROS_PER_DAY - F.avg("micros")
    trends = points.groupBy("profile_id").agg(
        F.count("*").alias("snapshots"),
        F.max("parse_time").alias("last_time"),
        (slope * MICROS_PER_DAY).alias("slope_per_day"),
        (F.avg(total_value().cast("double")) + slope * offset_from_mean).alias(
            "forecast_value"
        ),
        spread.alias("spread"),
    )
    return trends.filter(F.col("spread") > 0).drop("spread")


def build_attribute_versions(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's nickname and country."""
    valid_observations = (
        observations.filter(F.col("success") & F.col("account_id").isNotNull())
        .filter(~F.col("country").eqNullSafe(PLACEHOLDER_COUNTRY))
        .select("account_id", *OBSERVATION_ORDER, "nickname", "country")
        .distinct()
    )
    bucketed = bucket_by_range(valid_observations, ["account_id"], OBSERVATION_ORDER)
    window_args = {
        "keys": ["account_id"],
        "order": OBSERVATION_ORDER,
        "slices": F.col(BUCKET_COL),
    }
    attributes = F.struct("nickname", "country")
    ordered_attributes = F.struct(*OBSERVATION_ORDER, attributes.alias("attributes"))
    flagged = with_preceding_aggregates(
        bucketed, **window_args, maxima={"previous": ordered_attributes}
    ).withColumn(
        "starts", (~F.col("previous.attributes").eqNullSafe(attributes)).cast("int")
    )
    versions = (
        with_preceding_aggregates(
            flagged, **window_args, sums={"started": F.col("starts")}
        )
        .withColumn("version_no", F.col("started") + F.col("starts"))
        .groupBy("account_id", "version_no", "nickname", "country")
        .agg(F.min("parsed_at").alias("valid_from"), F.count("*").alias("observations"))
    )
    end_times = versions.select(
        "account_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["account_id", "version_no"], "left").select(
        "account_id",
        "version_no",
        "nickname",
        "country",
        "valid_from",
        "valid_to",
        "observations",
    )
