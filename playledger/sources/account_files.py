"""Reader for account lists stored as text files with one entry per line."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.schemas import INPUTS
from playledger.sources import folders


def read_account_file(
    spark: SparkSession, path: str, session_id: int, parse_time: datetime
) -> DataFrame:
    """Read a file's non-empty lines as a session's inputs, preserving order and duplicates.

    `input_pos` is the byte offset of the line's block plus its row number within that block.
    Positions have gaps but follow file order, and blocks can be read in parallel.
    """
    if folders.is_folder(spark, path):
        raise ValueError(
            f"{path} is a folder, and several files have no order among them"
        )
    lines = spark.read.text(path).select(
        F.col("value").alias("account_input"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("block").orderBy("serial")
    )
    inputs = lines.filter(F.col("account_input") != "").withColumns(
        {
            "session_id": F.lit(session_id),
            "parse_time": F.lit(parse_time),
            "input_pos": F.col("block") + block_row_number,
        }
    )
    return INPUTS.conform(inputs)
