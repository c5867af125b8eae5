"""Similarity join that finds pairs of profiles with near-duplicate game libraries.

Identical libraries are deduplicated first, so a farm of cloned accounts is compared only once.
Two libraries become a candidate pair only if they match on a MinHash band and share one of their
rarest games (prefix filtering). Every candidate is then verified exactly. Neither filter is
selective enough alone: a popular bundle makes many libraries collide on a band, and even a rare
game gains owners as the number of accounts grows. Near duplicates share almost all their rare
games and would be paired once per game, so they are bucketed by band only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.scratch import materialize

# Two libraries with similarity s match on a whole band with probability s ** HASHES_PER_BAND.
HASHES_PER_BAND = 6
# Probability of missing a pair exactly at the threshold; it is lower for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 0.003
# Join keys with more rows than this are salted into tiles of roughly this size.
TILE_SIZE = 256
# Libraries are compared in pages of at most 2 ** 16 games to bound the size of every array.
_PAGE_BITS = 16


def find_similar_libraries(
    ownership: DataFrame,
    threshold: float = 0.8,
    min_games: int = 10,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find pairs of libraries with at least `min_games` and Jaccard similarity >= `threshold`.

    Reported metrics are exact and there are no false positives. A qualifying pair can be missed;
    see `MAX_FALSE_NEGATIVE_RATE`.
    """
    fingerprints = materialize(
        _compute_fingerprints(ownership).filter(F.col("games") >= min_games)
    )
    libraries = fingerprints.groupBy("library", "games").agg(
        F.min("profile_id").alias("profile_id"), F.count("*").alias("holders")
    )
    page = F.shiftright("game_id", _PAGE_BITS).alias("page")
    pages = materialize(
        ownership.join(libraries, "profile_id")
        .groupBy("profile_id", "library", "games", page)
        .agg(F.collect_list("game_id").alias("owned"))
    )
    similar_pairs = _verify_candidates(
        _meetings(pages, threshold, tile_size).distinct(), pages, threshold
    )
    identical_pairs = libraries.filter(F.col("holders") > 1).select(
        "library",
        F.col("library").alias("other_library"),
        F.col("games").alias("shared_games"),
        F.lit(1.0).alias("similarity"),
    )
    left_id = F.col("profile_id")
    right_id = F.col("other_profile_id")
    owners = fingerprints.select("library", "profile_id")
    return (
        similar_pairs.unionByName(identical_pairs)
        .join(owners, "library")
        .transform(
            _tiled_join, _prefix_other_columns(owners), "other_library", tile_size
        )
        .filter((F.col("library") != F.col("other_library")) | (left_id < right_id))
        .select(
            F.least(left_id, right_id).alias("profile_id"),
            F.greatest(left_id, right_id).alias("other_profile_id"),
            "shared_games",
            "similarity",
        )
    )


def compute_num_bands(threshold: float) -> int:
    """Return the number of bands needed to meet `MAX_FALSE_NEGATIVE_RATE` at `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    collision_prob = threshold**HASHES_PER_BAND
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob))
    )


def _compute_fingerprints(ownership: DataFrame) -> DataFrame:
    """Compute each profile's `games` count and an order-independent 128-bit `library` digest."""
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), "game_id").cast("decimal(20,0)"))
        for seed in (1, 2)
    ]
    return ownership.groupBy("profile_id").agg(
        F.count("*").alias("games"),
        F.unhex(F.md5(F.concat_ws(" ", *hash_sums))).alias("library"),
    )


def _find_shared_bands(games: DataFrame, threshold: float) -> DataFrame:
    """Return each library's MinHash band digests that collide with those of another library."""

    def min_hash(hash_index: int) -> Column:
        return F.min(
            F.xxhash64(F.col("band") * HASHES_PER_BAND + hash_index, "game_id")
        )

    bands = materialize(
        games.withColumn(
            "band", F.explode(F.sequence(F.lit(1), F.lit(compute_num_bands(threshold))))
        )
        .groupBy("profile_id", "games", "band")
        .agg(F.xxhash64(*map(min_hash, range(HASHES_PER_BAND))).alias("digest"))
        .drop("band")
    )
    return bands.join(
        bands.groupBy("digest").count().filter("count > 1"), "digest", "semi"
    )


def _select_prefix_games(games: DataFrame, threshold: float) -> DataFrame:
    """Select each library's prefix: its rarest games, one more than a similar library can lack.

    Two libraries that meet the threshold always share a prefix game (the prefix filter of
    Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins", 2006).
    """
    rarest_first = Window.partitionBy("profile_id").orderBy("count", "game_id")
    suffix_fraction = (F.col("games") - F.row_number().over(rarest_first) + 1) / F.col(
        "games"
    )
    ranked = games.join(games.groupBy("game_id").count(), "game_id").withColumn(
        "rest", suffix_fraction
    )
    return ranked.filter(F.col("rest") >= threshold)


def _assign_buckets(games: DataFrame, threshold: float) -> DataFrame:
    """Assign each library to the buckets used to generate candidate pairs.

    Libraries that match on a band are split by prefix game only if that yields fewer pairs, so a
    band never generates more pairs than an all-pairs comparison of its members would.
    """
    bands = materialize(_find_shared_bands(games, threshold))
    prefix_games = _select_prefix_games(
        games.join(bands, "profile_id", "semi"), threshold
    )
    bands_by_game = materialize(
        bands.join(prefix_games.select("profile_id", "game_id"), "profile_id")
    )
    assignments = bands_by_game.unionByName(bands, allowMissingColumns=True)

    is_split = F.col("game_id").isNotNull()
    pair_count = F.col("count") * (F.col("count") - 1.0)
    pairs_saved = F.sum(F.when(is_split, -pair_count).otherwise(pair_count))
    bucket_sizes = assignments.groupBy("digest", "game_id").count()
    split_flags = materialize(
        bucket_sizes.groupBy("digest").agg((pairs_saved > 0).alias("split"))
    )
    selected = assignments.join(split_flags, "digest").filter(
        is_split == F.col("split")
    )
    return selected.select(
        "profile_id", "games", F.xxhash64("digest", "game_id").alias("bucket")
    )


def _meetings(pages: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Generate candidate library pairs that pass the size filter, one row per shared bucket."""
    games = pages.select("profile_id", "games", F.explode("owned").alias("game_id"))
    buckets = materialize(_assign_buckets(games, threshold))
    size_ratio = F.least("games", "other_games") / F.greatest("games", "other_games")
    return (
        _tiled_join(
            buckets,
            _prefix_other_columns(buckets, shared="bucket"),
            "bucket",
            tile_size,
        )
        .filter(
            (F.col("profile_id") < F.col("other_profile_id"))
            & (size_ratio >= threshold)
        )
        .select("profile_id", "other_profile_id")
    )


def _verify_candidates(
    candidates: DataFrame, pages: DataFrame, threshold: float
) -> DataFrame:
    """Compute each candidate pair's exact overlap and keep the pairs that meet the threshold."""
    overlap = F.col("shared_games")
    return (
        candidates.join(pages, "profile_id")
        .join(_prefix_other_columns(pages, shared="page"), ["other_profile_id", "page"])
        .groupBy("library", "other_library", "games", "other_games")
        .agg(
            F.sum(F.array_size(F.array_intersect("owned", "other_owned"))).alias(
                "shared_games"
            )
        )
        .withColumn(
            "similarity", overlap / (F.col("games") + F.col("other_games") - overlap)
        )
        .filter(F.col("similarity") >= threshold)
        .drop("games", "other_games")
    )


def _tiled_join(
    rows: DataFrame, others: DataFrame, key: str, tile_size: int
) -> DataFrame:
    """Inner join on `key`, salting skewed keys into tiles of roughly `tile_size` rows of `others`.

    A skewed key is small before the join and large after it. Spark sizes tasks by their input and
    would process the key in a single task, so the number of partitions is set explicitly.
    """
    skewed_keys = (
        others.groupBy(key)
        .count()
        .filter(F.col("count") > tile_size)
        .select(key, F.ceil(F.col("count") / tile_size).alias("tiles"))
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    salt = F.pmod(F.xxhash64("other_profile_id"), num_tiles)
    left = rows.join(skewed_keys, key, "left").select(
        *rows.columns, all_salts.alias("tile")
    )
    right = others.join(skewed_keys, key, "left").select(
        *others.columns, salt.alias("tile")
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        left.repartition(num_partitions, key, "tile")
        .join(right, [key, "tile"])
        .drop("tile")
    )


def _prefix_other_columns(rows: DataFrame, shared: str | None = None) -> DataFrame:
    return rows.toDF(
        *(name if name == shared else f"other_{name}" for name in rows.columns)
    )
