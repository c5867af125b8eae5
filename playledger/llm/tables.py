"""Helpers for reading corpus tables and building small configuration tables."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playledger.sources.folders import get_fs_and_path

_SMALL_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` in `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table with enough partitions to use every core."""
    return spread(read_table(spark, folder, "documents"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Spark splits larger scans itself."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < cores:
        return df
    fs_paths = (get_fs_and_path(spark, file) for file in files)
    sizes = [
        fs.getFileStatus(path).getLen() for fs, path in fs_paths if fs.exists(path)
    ]
    return (
        df.repartition(cores) if 0 < sum(sizes) <= cores * _SMALL_BYTES_PER_CORE else df
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan as a literal, so executors need no Python worker."""
    column_names = StructType.fromDDL(schema).names
    records_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), f"array<struct<{schema}>>"))
    )
