"""Unsupervised anomaly detection on account histories.

Levels and libraries normally only grow, and slowly. A hijacked account loses its inventory, a sold
one loses games or levels, and a farmed one grows in bursts. Each change between two snapshots is
binned on six such signals, and the model is each signal's empirical distribution over all changes
of all accounts. An account's score is the sum over signals of -ln(p), where p is the probability
that a normal history of the same length contains a change as extreme as the account's largest.
This follows Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative
Distribution Functions" (2022), and needs no labels or thresholds. Rank alone cannot distinguish the
largest normal change from a total loss, so each term is also weighted by the change's magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.measures import FALLBACK_LEVEL, is_placeholder
from playledger.functions.times import MICROS_PER_DAY
from playledger.operators.histories import history_window
from playledger.operators.ordering import add_row_number
from playledger.operators.runs import join_snapshots_to_timeline
from playledger.scratch import materialize

# Suspected cause to report for an account's highest-scoring signal.
SUSPICION_BY_SIGNAL = {
    "inventory_loss": "hijacked",
    "games_loss": "sold",
    "level_loss": "sold",
    "inventory_burst": "farmed",
    "games_burst": "farmed",
    "level_burst": "farmed",
}
# Added to the old and new values, so that going from one item to two does not count as doubling.
_SMOOTHING = {"level": 5, "games": 5, "inventory": 25}
# A change is a log ratio of at most 22, so each signal has no more than 1,100 bins.
_BINS_PER_UNIT = 50
# Treat a 0 as a total loss rather than a failed API call if it never recovers and appears in at
# least this many snapshots.
_PERSISTENT_ZERO_SNAPSHOTS = 3


def rank_anomalous_profiles(
    snapshots: DataFrame, sessions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Rank stored profiles with at least two valid snapshots by descending anomaly score."""
    signals = list(SUSPICION_BY_SIGNAL)
    changes = materialize(_compute_relative_changes(snapshots, sessions))

    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("grade")))
    tail_probabilities = materialize(
        changes.unpivot([], signals, "signal", "grade")
        .groupBy("signal", "grade")
        .count()
        .withColumn("share", tail_count / F.sum("count").over(signal_window))
    )

    max_changes = changes.groupBy("profile_id").agg(
        F.count("*").alias("steps"),
        *(F.max(signal).alias(signal) for signal in signals),
    )
    p_value = 1 - (1 - F.col("share")) ** F.col("steps")
    top_signal = F.max(F.when(F.col("grade") > 0, F.struct("surprise", "signal")))[
        "signal"
    ]
    profile_details = profiles.select(
        F.col("id").alias("profile_id"), "account_id", "nickname"
    )
    scores = (
        max_changes.unpivot(["profile_id", "steps"], signals, "signal", "grade")
        .join(tail_probabilities, ["signal", "grade"])
        .withColumn("surprise", -F.log(p_value) * (1 + F.col("grade") / _BINS_PER_UNIT))
        .groupBy("profile_id", "steps")
        .agg(F.round(F.sum("surprise"), 9).alias("score"), top_signal.alias("signal"))
        .join(profile_details, "profile_id")
    )
    suspicion_map = F.map_from_arrays(
        F.lit(signals), F.lit(list(SUSPICION_BY_SIGNAL.values()))
    )
    return add_row_number(
        scores, [], [F.desc("score"), "profile_id"], "position"
    ).select(
        "position",
        *profile_details.columns,
        "steps",
        "score",
        "signal",
        suspicion_map[F.col("signal")].alias("suspicion"),
    )


def _compute_relative_changes(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each metric's binned relative loss and growth for snapshots after a profile's first.

    A failed API call stores level 10 or a count of 0, so those values are skipped unless the 0
    persists while other calls succeed. Growth is discounted by the elapsed time.
    """
    level, games, inventory = map(
        F.col, ["account_level", "games_count", "inventory_value"]
    )
    metrics = {
        "level": F.when((level >= 0) & (level != FALLBACK_LEVEL), level),
        "games": F.when((games > 0) | _is_persistent_zero(games), games),
        "inventory": F.when(
            (inventory > 0) | _is_persistent_zero(inventory), inventory
        ),
    }
    preceding_window = history_window().rowsBetween(Window.unboundedPreceding, -1)
    epoch_day = F.unix_micros("parse_time") / MICROS_PER_DAY
    signal_columns = []
    for name, metric in metrics.items():
        log_value = F.log(metric.cast("double") + _SMOOTHING[name])
        growth = log_value - F.last(log_value, ignorenulls=True).over(preceding_window)
        elapsed_days = epoch_day - F.max(F.when(metric.isNotNull(), epoch_day)).over(
            preceding_window
        )
        growth_rate = growth / F.sqrt(F.greatest(elapsed_days, F.lit(1.0)))
        signal_columns += [
            _discretize_strength(-growth).alias(f"{name}_loss"),
            _discretize_strength(growth_rate).alias(f"{name}_burst"),
        ]

    valid_snapshots = snapshots.filter(
        (F.col("status") == "success") & ~is_placeholder()
    )
    row_number = F.row_number().over(history_window()).alias("visit")
    changes = join_snapshots_to_timeline(valid_snapshots, sessions).select(
        "profile_id", row_number, *signal_columns
    )
    return changes.filter(F.col("visit") > 1).drop("visit")


def _is_persistent_zero(metric: Column) -> Column:
    positive_run = F.when(metric > 0, F.col("run_no"))
    last_positive_run = F.max(positive_run).over(Window.partitionBy("profile_id"))
    zero_count = F.count_if(metric == 0).over(
        history_window().rowsBetween(0, _PERSISTENT_ZERO_SNAPSHOTS - 1)
    )
    return (F.col("run_no") > last_positive_run) & (
        zero_count == _PERSISTENT_ZERO_SNAPSHOTS
    )


def _discretize_strength(strength: Column) -> Column:
    return F.floor(F.greatest(strength, F.lit(0.0)) * _BINS_PER_UNIT)
