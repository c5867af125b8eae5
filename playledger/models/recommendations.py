"""Game recommendations using item-based collaborative filtering on co-ownership."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.measures import zero_if_null
from playledger.operators.cooccurrence import (
    find_large_libraries,
    top_cooccurring_games,
)
from playledger.operators.ordering import add_row_number, get_top_n_per_group
from playledger.scratch import materialize
from playledger.session import run_concurrently

# Number of co-occurring games the model keeps for each game.
NUM_NEIGHBOURS = 40
# Added to a game's owner count to down-weight similarities based on only a few owners.
SHRINKAGE = 20
# Minimum library size for holding out the latest game for evaluation.
MIN_GAMES_FOR_HOLD_OUT = 5
# Similarities are scaled to integers so that their sum does not depend on summation order.
_SCORE_SCALE = 1_000_000


def get_latest_games(
    ownership: DataFrame, min_games: int = MIN_GAMES_FOR_HOLD_OUT
) -> DataFrame:
    """Return the latest game in each library with at least `min_games` games.

    Games with a null `first_seen` are treated as the oldest.
    """
    latest_game_id = F.max(F.struct("first_seen", "game_id"))["game_id"]
    libraries = ownership.groupBy("profile_id").agg(
        latest_game_id.alias("game_id"), F.count("*").alias("games")
    )
    return libraries.filter(F.col("games") >= min_games).drop("games")


def recommend_with_hold_out(ownership: DataFrame, limit: int = 10) -> DataFrame:
    """Run `recommend` with each library's latest game held out and returned as `hidden_game_id`."""
    join_keys = ["profile_id", "game_id"]
    held_out = materialize(get_latest_games(ownership))
    training = materialize(
        ownership.select(join_keys).join(held_out, join_keys, "anti")
    )
    labels = held_out.withColumnRenamed("game_id", "hidden_game_id")
    return recommend(training, limit).join(labels, "profile_id", "left")


def recommend(
    ownership: DataFrame, limit: int = 10, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return the top `limit` unowned games per profile, or fewer if not enough exist.

    Each owned game adds to a neighbour's score the fraction of its owners who also own that
    neighbour. Any remaining slots are backfilled with the most popular games, with a score of 0.
    """
    owner_counts = ownership.groupBy("game_id").agg(F.count("*").alias("owners"))
    similarity = F.ceil(
        _SCORE_SCALE * F.col("shared_owners") / (F.col("owners") + SHRINKAGE)
    )
    similarities = (
        top_cooccurring_games(ownership, neighbours)
        .join(owner_counts, "game_id")
        .select(
            "game_id",
            F.col("other_game_id").alias("candidate"),
            similarity.alias("vote"),
        )
    )
    large_libraries, model, popularity_ranks = run_concurrently(
        ownership.sparkSession,
        lambda: materialize(find_large_libraries(ownership)),
        lambda: materialize(similarities),
        lambda: add_row_number(
            owner_counts, [], [F.desc("owners"), "game_id"], "chart_place"
        ),
    )
    owned_games = ownership.select("profile_id", "game_id")
    # Keep each regular-sized library in one partition so its scores aggregate without a shuffle.
    regular_rows = owned_games.join(large_libraries, "profile_id", "anti").repartition(
        "profile_id"
    )
    skewed_rows = owned_games.join(large_libraries, "profile_id", "semi").repartition(
        "profile_id", "game_id"
    )
    select_top = partial(
        _select_top_candidates, model=model, charts=popularity_ranks, limit=limit
    )
    return select_top(regular_rows).unionByName(select_top(skewed_rows))


def _select_top_candidates(
    libraries: DataFrame, model: DataFrame, charts: DataFrame, limit: int
) -> DataFrame:
    similar_games = libraries.join(model, "game_id").select(
        "profile_id", "candidate", "vote"
    )
    owned_games = libraries.withColumnRenamed("game_id", "candidate").withColumn(
        "own", F.lit(True)
    )
    # For a library of n games, the n + limit most popular games include at least `limit` unowned.
    backfill_ranks = F.explode(F.sequence(F.lit(1), F.col("count") + limit))
    popular_games = (
        libraries.groupBy("profile_id")
        .count()
        .select("profile_id", backfill_ranks.alias("chart_place"))
        .join(
            charts.select("chart_place", F.col("game_id").alias("candidate")),
            "chart_place",
        )
    )
    candidates = (
        similar_games.unionByName(owned_games, allowMissingColumns=True)
        .unionByName(popular_games, allowMissingColumns=True)
        .groupBy("profile_id", F.col("candidate").alias("game_id"))
        .agg(
            (zero_if_null(F.sum("vote")) / _SCORE_SCALE).alias("score"),
            F.min("chart_place").alias("chart_place"),
            F.count("own").alias("own"),
        )
        .filter(F.col("own") == 0)
    )
    sort_order = [F.desc("score"), F.asc_nulls_last("chart_place"), "game_id"]
    top_candidates = get_top_n_per_group(candidates, ["profile_id"], sort_order, limit)
    return top_candidates.select("profile_id", "position", "game_id", "score")
