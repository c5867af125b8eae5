"""SparkSession factories with the recommended configuration for the jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_cluster_session() -> SparkSession:
    """Create a SparkSession whose master, memory and parallelism are set by `spark-submit`."""
    return (
        SparkSession.builder.appName("playledger")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int | str = "*", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode SparkSession tuned for small tables."""
    settings = {
        **RECOMMENDED_SETTINGS,
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Keep all cores busy on small shuffles, and list local directories without a Spark job.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        **(overrides or {}),
    }
    builder = SparkSession.builder.appName("playledger").master(f"local[{cores}]")
    return builder.config(map=settings).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that none waits on another's straggler tasks.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
