"""Estimate an account's level from its library size and inventory value.

Level roughly follows a power law in both, so the model is a log-log linear regression. The mean in
log space approximates the median level, which keeps the absolute error low.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from playledger.functions.measures import FALLBACK_LEVEL
from playledger.operators.histories import latest_snapshots
from playledger.scratch import materialize

# Shrinks predictions towards the fallback level when there are few training profiles.
_RIDGE_PENALTY = 0.1


def estimate_levels(snapshots: DataFrame, folds: int = 10) -> DataFrame:
    """Predict `estimated_level` for each profile from its latest snapshot that has games.

    Profiles are hashed into folds and predicted out-of-fold, so a profile's own level never leaks
    into its estimate. A single aggregation collects the sufficient statistics for all fits.
    """
    level = F.col("account_level")
    valid_snapshots = snapshots.filter(
        (F.col("games_count") > 0) & (F.col("inventory_value") >= 0)
    )
    latest = materialize(
        latest_snapshots(
            valid_snapshots, ["account_level", "games_count", "inventory_value"]
        )
    ).withColumns(
        {
            "known_level": F.when((level >= 0) & (level != FALLBACK_LEVEL), level),
            "fold": F.pmod(F.hash("profile_id"), F.lit(folds)),
        }
    )
    features = _feature_columns()
    fold_stats = (
        latest.filter(F.col("known_level").isNotNull())
        .groupBy("fold")
        .agg(
            F.array(*(F.sum(a * b) for a in features for b in features)).alias(
                "products"
            ),
            F.array(*(F.sum(a * F.log1p("known_level")) for a in features)).alias(
                "targets"
            ),
            F.max("known_level").alias("highest"),
        )
        .collect()
    )
    models = [
        _fit_ridge([row for row in fold_stats if row.fold != fold], len(features))
        for fold in range(folds)
    ]
    weights, max_level = (
        F.lit(list(fold_values))[F.col("fold")] for fold_values in zip(*models)
    )
    estimate = F.expm1(sum(weights[i] * feature for i, feature in enumerate(features)))
    clipped_estimate = F.least(F.greatest(estimate, F.lit(0.0)), max_level)
    return latest.select(
        "profile_id",
        "snapshot_id",
        "known_level",
        clipped_estimate.alias("estimated_level"),
    )


def _feature_columns() -> list[Column]:
    """Return the intercept and feature columns.

    An inventory value of 0 more often means private than empty, so it gets its own indicator.
    """
    is_zero_inventory = (F.col("inventory_value") == 0).cast("double")
    return [
        F.lit(1.0),
        F.log1p("games_count"),
        F.log1p("inventory_value"),
        is_zero_inventory,
    ]


def _fit_ridge(fold_stats: list[Row], num_features: int) -> tuple[list[float], float]:
    """Fit ridge regression on the given folds and return the weights and maximum observed level."""
    xtx = _RIDGE_PENALTY * np.eye(num_features)
    xty = np.zeros(num_features)
    xty[0] = _RIDGE_PENALTY * math.log1p(FALLBACK_LEVEL)
    for row in sorted(fold_stats):
        xtx += np.reshape(row.products, (num_features, num_features))
        xty += row.targets
    max_level = max((row.highest for row in fold_stats), default=FALLBACK_LEVEL)
    return np.linalg.solve(xtx, xty).tolist(), float(max_level)
