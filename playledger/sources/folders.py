"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# By default, a file stream skips files more than a week older than the newest one, and processes
# the entire backlog in a single micro-batch.
STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(2**40)}

_SESSION_DIR_PATTERN = re.compile(r"session_id=(-?\d+)")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. Raises FileNotFoundError if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the `_SUCCESS` marker, since not every output committer creates it."""
    touch(spark, f"{folder}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at `path` if it does not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_marker_file(spark: SparkSession, folder: str, name: str) -> None:
    """Atomically create the file `name` in `folder`, with its own name as the content."""
    fs, temp_path = get_fs_and_path(spark, f"{folder}/_{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.writeBytes(name)
    finally:
        stream.close()
    if not fs.rename(temp_path, get_fs_and_path(spark, f"{folder}/{name}")[1]):
        raise OSError(f"cannot add {name} to {folder}")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _extract_paths(spark, fs.listStatus(hadoop_path))
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return _extract_paths(spark, fs.globStatus(hadoop_path))


def session_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Map session IDs to the partition directories written by `partitioned_session_writer`."""
    matches = filter(
        None, map(_SESSION_DIR_PATTERN.fullmatch, list_child_names(spark, path))
    )
    return {int(match[1]): f"{path}/{match[0]}" for match in matches}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def partitioned_session_writer(
    rows: DataFrame, partition_cols: Sequence[str] = ("session_id",)
) -> DataFrameWriter:
    """Return a writer partitioned by `partition_cols`, with one directory per session.

    Rebalancing coalesces small sessions into shared tasks and splits large ones across tasks. Rows
    are sorted by `profile_id` when that column is present, so lookups can skip most of each file.
    """
    sort_cols = (
        [*partition_cols, "profile_id"]
        if "profile_id" in rows.columns
        else partition_cols
    )
    return (
        rows.hint("rebalance", *partition_cols)
        .sortWithinPartitions(*sort_cols)
        .write.partitionBy(*partition_cols)
    )


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path; PySpark has no public API for listing directories."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _extract_paths(spark: SparkSession, statuses: JavaObject) -> list[str]:
    """Extract the paths from a FileStatus array in bulk, avoiding per-file Py4J round trips."""
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return joined.split("\0") if joined else []


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
