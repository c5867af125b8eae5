"""Exact game co-occurrence counts (shared owners), computed without a row per pair of games.

A self-join on the profile would turn a library of n games into n * n rows. Instead this uses the
stripes pattern: each task aggregates its libraries into one sparse vector per game, and only those
`stripes` are shuffled.

The few largest libraries (heavy profiles) are handled separately. Each game has a bitmask, `mark`,
with one bit set per heavy profile that owns it, so the heavy profiles that two games share are the
bitwise AND of their masks. Games that co-occur only through heavy profiles tie with others of the
same mask, and ties go to the lowest id. So besides its stripe, a game only needs to consider the
first few games of each mask.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playledger.operators import stripes
from playledger.operators.ordering import get_top_n_per_group
from playledger.scratch import materialize

# Larger libraries are split across tasks, each of which builds stripes for about this many games.
GAMES_PER_PART = 256
# The bitmask must fit in a signed byte.
MAX_HEAVY_PROFILES = 7


def compute_game_cooccurrence(ownership: DataFrame, limit: int = 10) -> DataFrame:
    """Return `top_cooccurring_games` with `lift`, the ratio of actual to expected shared owners."""
    owner_counts = ownership.groupBy("game_id").count()
    num_profiles = ownership.agg(F.count_distinct("profile_id")).scalar()
    lift = (
        F.col("shared_owners") / F.col("owners") * num_profiles / F.col("other_owners")
    )
    return (
        top_cooccurring_games(ownership, limit)
        .join(owner_counts.toDF("game_id", "owners"), "game_id")
        .join(owner_counts.toDF("other_game_id", "other_owners"), "other_game_id")
        .select(
            "game_id", "position", "other_game_id", "shared_owners", lift.alias("lift")
        )
    )


def find_large_libraries(
    ownership: DataFrame, threshold: int = GAMES_PER_PART
) -> DataFrame:
    """Return the profiles that own more than `threshold` games, with their game `count`."""
    return ownership.groupBy("profile_id").count().where(F.col("count") > threshold)


def top_cooccurring_games(
    ownership: DataFrame, limit: int, games_per_part: int = GAMES_PER_PART
) -> DataFrame:
    """Return each game's top `limit` other games by `shared_owners`, breaking ties by lowest id."""
    large_libraries = materialize(find_large_libraries(ownership, games_per_part))
    heavy_profiles = large_libraries.orderBy(F.desc("count"), "profile_id").take(
        MAX_HEAVY_PROFILES
    )
    heavy_ids = [row.profile_id for row in heavy_profiles]
    bitmasks = materialize(_heavy_profile_bitmasks(ownership, heavy_ids))
    # At most 127 masks with limit + 1 games each; the extra game makes up for a self-match.
    candidates = get_top_n_per_group(
        bitmasks, ["mark"], ["game_id"], limit + 1
    ).toArrow()

    top_games = (
        _split_libraries(ownership, large_libraries, heavy_ids, games_per_part)
        .join(bitmasks, "game_id", "left")
        .fillna(0, "mark")
        .repartition("profile_id", "part")
        .sortWithinPartitions("profile_id", "part")
        .mapInArrow(stripes.count, from_arrow_schema(stripes.STRIPE_SCHEMA))
        .repartition("game_id")
        .sortWithinPartitions("game_id")
        .mapInArrow(
            partial(stripes.merge, candidates, limit),
            from_arrow_schema(stripes.PARTNERS_SCHEMA),
        )
    )
    return top_games.select(
        "game_id", F.posexplode(F.arrays_zip("others", "counts"))
    ).select(
        "game_id",
        (F.col("pos") + 1).alias("position"),
        F.col("col.others").alias("other_game_id"),
        F.col("col.counts").alias("shared_owners"),
    )


def _heavy_profile_bitmasks(ownership: DataFrame, heavy_ids: list[int]) -> DataFrame:
    profile_id = F.col("profile_id")
    bits = [
        (profile_id == heavy_id).cast("int") * 2**i
        for i, heavy_id in enumerate(heavy_ids)
    ]
    bitmask = F.bit_or(sum(bits, F.lit(0))).cast("tinyint")
    return (
        ownership.where(profile_id.isin(heavy_ids))
        .groupBy("game_id")
        .agg(bitmask.alias("mark"))
    )


def _split_libraries(
    ownership: DataFrame,
    large_libraries: DataFrame,
    heavy_ids: list[int],
    games_per_part: int,
) -> DataFrame:
    """Replicate each library once per part, flagging the games assigned to that part as `counted`.

    Each game of a heavy profile gets its own part, so it emits a stripe but forms no pairs.
    """
    is_heavy = F.col("profile_id").isin(heavy_ids)
    num_parts = F.coalesce(F.ceil(F.col("count") / games_per_part), F.lit(1))
    part_ids = F.when(is_heavy, F.array("game_id")).otherwise(
        F.sequence(F.lit(0), num_parts - 1)
    )
    is_counted = is_heavy | (F.pmod(F.hash("game_id"), num_parts) == F.col("part"))
    return (
        ownership.join(large_libraries, "profile_id", "left")
        .withColumn("part", F.explode(part_ids))
        .select("profile_id", "part", "game_id", is_counted.alias("counted"))
    )
