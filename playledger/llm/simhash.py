"""Near-duplicate document detection with SimHash.

Each fingerprint is embedded as a vector of per-segment bit counts. Flipping a bit changes one
count by one, so the Manhattan distance between two vectors is a lower bound on the Hamming distance
between their fingerprints. A range join on the grid of those vectors therefore finds every close
pair, and candidates are verified by exact Hamming distance. Exact duplicates share a fingerprint
and enter the join only once.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playledger.llm.texts import make_arrow_udf, document_key, utf8_bytes
from playledger.operators.aliases import connected_components
from playledger.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# With 32 segments, unrelated fingerprints are within Manhattan distance 2 with probability 2 ** -35.
SEGMENT_BITS = 2
# The join switches to a finer grid around cells with more fingerprints than this.
CELL_CAPACITY = 16

_FINGERPRINT_BITS = 64
_HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with too few words is a single
    shingle, and null or blank text has the fingerprint 0.
    """
    return make_arrow_udf(partial(_compute_fingerprint, shingle_words), "long")(
        utf8_bytes(text)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Duplicate rows
    are preserved, and other columns are ignored. A row with a null id is grouped like any other, and
    its `component_id` is null only if every id in its component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    members = _cluster_fingerprints(fingerprints, "doc_id", max_distance)
    groups = materialize(
        members.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    # Force sort-merge joins: these tables have about one row per document, and take far more memory
    # than their file sizes suggest.
    components = members.join(groups.hint("merge"), "root").select(
        "fingerprint", "component_id"
    )
    grouped = fingerprints.join(components.hint("merge"), "fingerprint")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept, nulls last. Rows with equal id and text are deduplicated.
    """
    key = document_key(docs).alias("key")
    fingerprints = materialize(
        docs.select(key, simhash("text", shingle_words).alias("fingerprint"))
    )
    members = _cluster_fingerprints(fingerprints, "key", max_distance)
    retained_keys = members.groupBy("root").agg(F.min("first").alias("key"))
    # Spark limits each key to one row per task before it shuffles for this window.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key.doc_id"))
    rows = docs.select(key, F.struct("*").alias("row")).withColumn("copy", row_number)
    return (
        rows.filter(F.col("copy") == 1)
        .join(retained_keys, "key", "semi")
        .select("row.*")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Find the pairs `low` < `high` of distinct `fingerprint` values within `max_distance` bits.

    Two vectors are within a distance if and only if some cell is within half that distance of both,
    so each fingerprint is replicated to the cells in that radius: about 49 for a distance of 2, and
    1,200 for 3 or 4. A pair is returned once for each cell it shares.

    Cells near a hot cell (over `cell_capacity`) are excluded from the join. Their fingerprints are
    joined recursively with segments half as wide, down to single bits, where no two fingerprints
    share a vector.
    """
    if segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError("segment_bits must be a power of two below 64")
    cells = fingerprints.select(
        _segment_bit_counts(segment_bits).alias("cell"), "fingerprint"
    )
    left, right = (
        _explode_neighbour_cells(cells, (max_distance + round_up) // 2, segment_bits)
        for round_up in (0, 1)
    )
    if segment_bits == 1:
        return _verify_candidate_pairs(left, right, max_distance)

    hot_cells = (
        cells.groupBy("cell")
        .count()
        .filter(F.col("count") > cell_capacity)
        .select("cell")
    )
    if hot_cells.isEmpty():
        return _verify_candidate_pairs(left, right, max_distance)
    dense_cells = materialize(
        _explode_neighbour_cells(
            hot_cells, (max_distance + 1) // 2, segment_bits
        ).distinct()
    )
    dense_fingerprints = materialize(
        right.join(dense_cells, "cell", "semi").select("fingerprint").distinct()
    )
    left, right = (side.join(dense_cells, "cell", "anti") for side in (left, right))
    dense_pairs = find_near_duplicate_pairs(
        dense_fingerprints, max_distance, segment_bits // 2, cell_capacity
    )
    return _verify_candidate_pairs(left, right, max_distance).union(dense_pairs)


def _compute_fingerprint(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, id_col: str, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `id_col` as `first` and its component `root`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    )
    roots = connected_components(
        find_near_duplicate_pairs(distinct, max_distance)
    ).toDF("fingerprint", "root")
    members = distinct.join(roots, "fingerprint", "left")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def _segment_bit_counts(segment_bits: int) -> Column:
    """Pack the per-segment bit counts of `fingerprint` into one long, each in its segment's bits."""
    mask = 2**segment_bits - 1
    counts = (
        f"shiftleft(bigint(bit_count(shiftrightunsigned(fingerprint, {shift}) & {mask})), {shift})"
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
    )
    return F.expr(" | ".join(counts))


def _explode_neighbour_cells(
    df: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Replicate each row to every `cell` within Manhattan distance `radius` of its own."""
    steps = [
        (shift, step)
        for shift in range(0, _FINGERPRINT_BITS, segment_bits)
        for step in (-1, 1)
    ]
    steps_sql = ", ".join(
        f"({shift} AS shift, {step} AS step)" for shift, step in [(0, 0), *steps]
    )
    bit_count = F.expr(f"shiftrightunsigned(cell, shift) & {2**segment_bits - 1}")
    for hop in range(radius):
        df = (
            df.select("*", F.inline(F.expr(f"array({steps_sql})")))
            .withColumn("bits", bit_count)
            .filter((F.col("bits") + F.col("step")).between(0, segment_bits))
            .withColumn("cell", F.expr("cell ^ shiftleft(bits ^ (bits + step), shift)"))
            .select(df.columns)
        )
        if hop:
            df = df.distinct()
    return df


def _verify_candidate_pairs(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    # Force a sort-merge join: Spark estimates one cell per fingerprint and would broadcast a side.
    low_df = left.toDF("cell", "low")
    high_df = right.toDF("cell", "high").hint("merge")
    within_distance = (
        F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance
    )
    return (
        low_df.join(high_df, "cell")
        .filter((F.col("low") < F.col("high")) & within_distance)
        .drop("cell")
    )
