"""Detect documents that contain benchmark items, even when fragmented and reordered.

A *seed* is the hash of an n-gram of `min_match` words. No step introduces false negatives:

1. Build a fixed-size Bloom filter of the benchmark seeds. A single pass over the corpus reduces
   each document to an *excerpt*: the words covered by seeds that pass the filter. No text is
   shuffled.
2. Join excerpts to items on seed to get candidate pairs. Each item drops as many of its most
   frequent seeds as cannot reach the threshold on their own, so boilerplate produces no candidates.
3. Verify each candidate pair with greedy string tiling to measure its actual coverage of the item.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.llm.texts import make_arrow_udf, document_key, sanitize_utf8
from playledger.llm.tiling import RollingHashes, greedy_string_tiling, hash_words
from playledger.scratch import materialize

MIN_MATCH_LENGTH = 4
MIN_COVERAGE = 0.5
# The Bloom filter uses 2 ** 8 bits per seed, capped at 2 ** 28 bits (32 MB). Past the cap, more
# false positives reach the excerpts, which increases runtime but does not change the result.
MAX_BITMAP_POWER = 28

_SPARSITY_POWER = 8
# Bit shifts for the two probes: each seed sets two bits, derived from its low and high 32 bits.
_BLOOM_SPARSITY_EXPONENT = (0, 32)
_TILES_SCHEMA = "array<struct<item_start int, text_start int, length int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH_LENGTH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return (document, benchmark item) pairs whose tiles cover at least `min_coverage` of the item.

    `benchmark` has `item_id` and `text`, and may be of any size. Returns `doc_id`, its `key` (see
    `document_key`), `item_id`, `coverage` and `tiles`: matching runs of at least `min_match` words
    with their start offsets in both texts. Matching ignores case and punctuation. Null texts are
    treated as empty, and texts shorter than `min_match` words never match. Duplicate rows produce
    duplicate pairs, and other columns are ignored.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    hash_item_udf = make_arrow_udf(
        partial(_hash_benchmark_item, min_match), "words array<long>, seeds array<long>"
    )
    items_df = _materialize_with_row_ids(
        benchmark, "item", F.col("item_id"), hash_item_udf(sanitize_utf8("text"))
    )
    item_seeds_df = items_df.select(
        "item", F.posexplode("seeds").alias("start", "seed")
    )

    excerpt_udf = make_arrow_udf(
        partial(
            _extract_candidate_excerpt, min_match, _build_bloom_filter(item_seeds_df)
        ),
        "words array<long>, places array<int>, seeds array<long>",
    )
    key = document_key(docs).alias("key")
    excerpts_df = _materialize_with_row_ids(
        docs, "excerpt", key, excerpt_udf(sanitize_utf8("text"))
    )
    excerpt_seeds_df = excerpts_df.select("excerpt", F.explode("seeds").alias("seed"))

    signature_seeds_df = _select_signature_seeds(
        item_seeds_df, excerpt_seeds_df, min_match, min_coverage
    )
    candidates_df = (
        excerpt_seeds_df.join(signature_seeds_df, "seed")
        .select("excerpt", "item")
        .distinct()
        .join(
            items_df.select("item", "item_id", F.col("words").alias("item_words")),
            "item",
        )
        .join(excerpts_df.filter(F.size("words") > 0), "excerpt")
    )
    tiles = make_arrow_udf(partial(_tile_excerpt, min_match), _TILES_SCHEMA)(
        "item_words", "words", "places"
    )
    tiled_df = materialize(
        candidates_df.select(
            "key", "item_id", F.size("item_words").alias("size"), tiles.alias("tiles")
        )
    )
    covered_words = F.aggregate(
        "tiles.length", F.lit(0), lambda acc, length: acc + length
    )
    return tiled_df.select(
        "key.doc_id",
        "key",
        "item_id",
        (covered_words / F.col("size")).alias("coverage"),
        "tiles",
    ).filter(F.col("coverage") >= min_coverage)


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its highest-coverage match.

    `matches` is the output of `find_contamination`. Ties are broken by the lowest `item_id`. Clean
    rows have a `coverage` of 0 and null `item_id` and `tiles`.
    """
    sortable_match = F.struct(
        (-F.col("coverage")).alias("order"), "item_id", "tiles", "coverage"
    )
    top_matches_df = materialize(
        matches.groupBy("key").agg(F.min(sortable_match).alias("leak"))
    )
    return (
        docs.select(document_key(docs).alias("key"))
        .join(top_matches_df, "key", "left")
        .select(
            "key.doc_id",
            F.col("leak").isNotNull().alias("contaminated"),
            F.zeroifnull("leak.coverage").alias("coverage"),
            "leak.item_id",
            "leak.tiles",
        )
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows that appear in `matches` from `find_contamination`, keeping all columns."""
    keyed_df = docs.select(document_key(docs).alias("key"), F.struct("*").alias("row"))
    return keyed_df.join(
        materialize(matches.select("key").distinct()), "key", "anti"
    ).select("row.*")


def _materialize_with_row_ids(
    rows: DataFrame, name: str, key_col: Column, struct_col: Column
) -> DataFrame:
    """Materialize `key_col` and the fields of `struct_col` with an id unique even across duplicates."""
    flattened_df = (
        rows.select(key_col, struct_col.alias("reading"))
        .select("*", "reading.*")
        .drop("reading")
    )
    return materialize(flattened_df.withColumn(name, F.monotonically_increasing_id()))


def _build_bloom_filter(item_seeds_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds as an array of 64-bit words."""
    log2_bits = min(
        item_seeds_df.count().bit_length() + _SPARSITY_POWER, MAX_BITMAP_POWER
    )
    probes = (
        F.shiftright("seed", shift).bitwiseAND(2**log2_bits - 1)
        for shift in _BLOOM_SPARSITY_EXPONENT
    )
    bitmap_words = (
        item_seeds_df.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("place"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**log2_bits // 64, np.int64)
    bitmap[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def _select_signature_seeds(
    item_seeds_df: DataFrame,
    excerpt_seeds_df: DataFrame,
    min_match: int,
    min_coverage: float,
) -> DataFrame:
    """Select seeds per `item` such that any document reaching `min_coverage` contains at least one.

    Each word is assigned the highest document frequency among the seeds that cover it. With an
    item's words sorted by descending frequency, the word that reaches the threshold sets the
    frequency cutoff: seeds above the cutoff cover too few words to match on their own.
    """
    doc_freq_df = excerpt_seeds_df.groupBy("seed").agg(F.count("*").alias("holders"))
    seed_freq_df = materialize(
        item_seeds_df.join(doc_freq_df, "seed", "left").fillna(0, "holders")
    )
    word_position = F.explode(F.sequence("start", F.col("start") + min_match - 1))
    word_freq_df = (
        seed_freq_df.select("item", "holders", word_position.alias("word"))
        .groupBy("item", "word")
        .agg(F.max("holders").alias("holders"))
    )
    item_window = Window.partitionBy("item")
    running_coverage = F.row_number().over(
        item_window.orderBy(F.desc("holders"))
    ) / F.count("*").over(item_window)
    cutoffs_df = (
        word_freq_df.withColumn("covered", running_coverage)
        .filter(F.col("covered") >= min_coverage)
        .groupBy("item")
        .agg(F.max("holders").alias("limit"))
    )
    signature_seeds_df = seed_freq_df.join(cutoffs_df, "item").filter(
        F.col("holders").between(1, F.col("limit"))
    )
    return materialize(signature_seeds_df.select("item", "seed").distinct())


def _hash_benchmark_item(min_match: int, text: str) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(text)
    return words, RollingHashes(words).of_length(min_match)


def _extract_candidate_excerpt(
    min_match: int, bitmap: np.ndarray, text: str
) -> tuple[np.ndarray, ...] | None:
    """Return the words covered by Bloom filter hits, their positions, and the distinct hit seeds."""
    words, seeds = _hash_benchmark_item(min_match, text)
    starts = np.arange(len(seeds))
    for shift in _BLOOM_SPARSITY_EXPONENT:
        bit_indices = (seeds[starts] >> shift) & (64 * len(bitmap) - 1)
        starts = starts[(bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1]
    if not len(starts):
        return None
    positions = np.unique(starts[:, None] + np.arange(min_match))
    return words[positions], positions.astype(np.int32), np.unique(seeds[starts])


def _tile_excerpt(
    min_match: int, item: list[int], words: list[int], places: list[int]
) -> list[tuple]:
    """Run greedy string tiling on an excerpt, filling each gap with a sentinel not in the item."""
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    sentinel = min(set(range(len(item) + 1)).difference(item))
    text, places = (
        np.insert(words, gaps, sentinel),
        np.insert(places, gaps, -1).tolist(),
    )
    tiles = greedy_string_tiling(np.array(item), text, min_match)
    return [tile._replace(text_start=places[tile.text_start]) for tile in tiles]
