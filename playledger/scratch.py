"""Intermediate results in the shared folder that `spark.checkpoint.dir` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.folders import get_fs_and_path

# Directories written by `materialize` in this process, oldest first.
_materialized_paths: list[str] = []


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/playledger-{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    Use this for results that are reused by several steps or must stay stable across task retries.
    Unlike a cache, the files survive executor loss. Downstream steps also get column pruning, and
    the planner has accurate size statistics when deciding whether to broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    _materialized_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the files that `materialize` wrote during the block, in any thread.

    DataFrames are lazy and may depend on those files, so save or show them inside the block.
    """
    initial_count = len(_materialized_paths)
    try:
        yield
    finally:
        while len(_materialized_paths) > initial_count:
            fs, hadoop_path = get_fs_and_path(spark, _materialized_paths.pop())
            fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playledger-"))
    return sc.getCheckpointDir()
