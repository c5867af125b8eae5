"""Shard a corpus with a two-pass external shuffle, using only native Spark expressions.

The first pass distributes the rows over small buckets by a seeded hash. The second permutes each
bucket with Fisher-Yates. Concatenated, the buckets form a uniform permutation of the corpus (Rao,
1961; Sandelius, 1962), which is assigned to shards round-robin. The rows cross the network once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.texts import empty_if_null
from playledger.operators.ordering import (
    add_row_number,
    bucket_by_number,
    with_preceding_aggregates,
)
from playledger.scratch import materialize

# Upper bounds on the average rows and text bytes per bucket. The row limit is low because Spark
# arrays are immutable, so every swap copies the bucket's permutation.
BUCKET_ROWS = 512
BUCKET_BYTES = 32 * 2**20


def record_size(text: Column | str) -> Column:
    """Return the size of a text in bytes, including its terminator. Null text is treated as empty."""
    return F.octet_length(empty_if_null(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    bucket_rows: int = BUCKET_ROWS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a `shard` and a consecutive `slot` within it, both zero-based.

    Shard row counts differ by at most one. The assignment is deterministic for the same rows and
    seed, regardless of partitioning. Rows with null or duplicate ids are distributed like any other,
    and existing `shard` or `slot` columns are replaced. `docs` is scanned several times.
    """
    if min(shards, bucket_rows, bucket_bytes) < 1:
        raise ValueError("shards and bucket sizes must be positive")
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(record_size("text")))
    ).first()
    num_buckets = max(
        1, math.ceil(num_rows / bucket_rows), math.ceil(total_bytes / bucket_bytes)
    )
    bucketed = _with_shuffle_keys(docs, seed).withColumn(
        "bucket", F.pmod("lot", F.lit(num_buckets))
    )

    bucket_offsets = with_preceding_aggregates(
        bucketed.groupBy("bucket").agg(F.count("*").alias("rows")),
        keys=[],
        order=["bucket"],
        slices=bucket_by_number("bucket"),
        sums={"offset": F.col("rows")},
    )
    # Compute the permutation on each bucket's first row and reuse it for the others, so this work
    # is distributed over the same tasks as the rows.
    bucket_window = Window.partitionBy("bucket").orderBy("lot")
    permutation = fisher_yates(F.col("rows"), F.xxhash64(F.lit(seed), "bucket"))
    permuted = (
        bucketed.join(materialize(bucket_offsets), "bucket")
        .withColumn("rank", F.row_number().over(bucket_window))
        .withColumn(
            "deck", F.first(F.when(F.col("rank") == 1, permutation)).over(bucket_window)
        )
        .select(
            "row",
            (F.col("offset") + F.element_at("deck", F.col("rank"))).alias("place"),
        )
    )
    shard = (F.col("place") % shards).cast("int")
    slot = F.expr(f"place div {shards}")
    row = F.col("row").withField("shard", shard).withField("slot", slot)
    return permuted.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Write the output of `assign_shards` to the new directory `path` and read it back.

    Each shard is a `shard=N` partition directory of Parquet files sorted by slot. Empty shards
    have no directory.
    """
    assigned = assign_shards(docs, shards, seed)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return a uniform permutation of 0 to `size` - 1 by inside-out shuffle. `size` must be positive."""

    def swap_in(permutation: Column, index: Column) -> Column:
        position = F.pmod(F.xxhash64(seed, index), index + 1).cast("int")
        before = F.slice(permutation, 1, position)
        after = F.slice(permutation, position + 2, index)
        return F.concat(
            before, F.array(index), after, F.slice(permutation, position + 1, 1)
        )

    indices = F.sequence(F.lit(0), size.cast("int") - 1)
    return F.aggregate(indices, F.array().cast("array<int>"), swap_in)


def _with_shuffle_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Return each row as a `row` struct with its own seeded shuffle key, `lot`.

    Rows that share an id would land in one unbounded bucket, so they are numbered and rehashed to
    avoid skew.
    """
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select(F.struct("*").alias("row"), shuffle_key.alias("lot"))
    duplicate_keys = materialize(
        rows.groupBy("lot").count().filter(F.col("count") > 1).select("lot")
    )
    if duplicate_keys.isEmpty():
        return rows
    tie_breakers = {
        "content": F.xxhash64("row.text"),
        "serial": F.monotonically_increasing_id(),
    }
    colliding_rows = materialize(
        rows.join(duplicate_keys, "lot", "semi").withColumns(tie_breakers)
    )
    numbered = add_row_number(colliding_rows, ["lot"], list(tie_breakers), "copy")
    rehashed = numbered.select("row", F.xxhash64("lot", "copy").alias("lot"))
    return rows.join(duplicate_keys, "lot", "anti").unionByName(rehashed)
