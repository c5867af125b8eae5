"""Account segmentation using k-means on level, library size and inventory value."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.operators.histories import latest_snapshots
from playledger.scratch import materialize
from playledger.session import run_concurrently

FEATURES = ["account_level", "games_count", "inventory_value"]
# Training points are pre-aggregated into grid cells of this width, in standard deviations.
_GRID_CELL_WIDTH = 0.1
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_KMEANS_SEEDS = (1, 2, 3)


def segment_profiles(snapshots: DataFrame, segments: int = 6) -> DataFrame:
    """Assign each profile a `segment` based on its latest complete snapshot.

    Segments are numbered from 0 in ascending order of their centroid's coordinate sum. Features are
    log-transformed and standardized. Their range is bounded, and so is the number of grid cells, so
    the cost of a k-means iteration is independent of the number of profiles.
    """
    complete_snapshots = snapshots
    for name in FEATURES:
        complete_snapshots = complete_snapshots.filter(F.col(name) >= 0)
    latest = materialize(latest_snapshots(complete_snapshots, FEATURES))
    features = _standardize(latest, [F.log1p(name) for name in FEATURES])
    distances = [
        F.struct(
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(features, centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(
            sorted(_fit_centroids(latest, features, segments), key=sum)
        )
    ]
    nearest_segment = F.array_min(F.array(*distances))["segment"]
    return latest.select("profile_id", "snapshot_id", nearest_segment.alias("segment"))


def _standardize(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], num_segments: int
) -> list[list[float]]:
    cell_key = F.array(*(F.floor(feature / _GRID_CELL_WIDTH) for feature in features))
    cells = materialize(
        df.groupBy(cell_key.alias("cell")).agg(
            F.array(*map(F.avg, features)).alias("middle"), F.count("*").alias("weight")
        )
    )
    sample_cells = cells.take(num_segments + 1)
    if len(sample_cells) <= num_segments:
        return [cell.middle for cell in sample_cells] or [[0.0] * len(features)]
    training = cells.select(
        array_to_vector(F.col("middle")).alias("features"), "weight"
    )
    estimators = [
        KMeans(k=num_segments, weightCol="weight", tol=0.01, seed=seed)
        for seed in _KMEANS_SEEDS
    ]
    models = run_concurrently(
        df.sparkSession, *(partial(estimator.fit, training) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
