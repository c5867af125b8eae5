"""Game ownership and playtime metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.measures import zero_if_null
from playledger.functions.times import utc_week
from playledger.operators.decoding import GAME_PRICE
from playledger.operators.ordering import bucket_by_number, with_preceding_aggregates
from playledger.schemas import INPUT_KEY
from playledger.scratch import materialize


def game_popularity(games: DataFrame, ownership: DataFrame) -> DataFrame:
    """Return every game in the catalogue with its owners, players, playtime and rank by owners."""
    minutes = F.col("playtime_forever")
    agg_exprs = {
        "owners": F.count("*"),
        "players": F.count_if(minutes > 0),
        "recent_players": F.count_if(F.col("playtime_2weeks") > 0),
        "total_minutes": F.sum(F.when(minutes > 0, minutes)),
    }
    counts = ownership.groupBy("game_id").agg(
        *(v.alias(name) for name, v in agg_exprs.items())
    )
    game_stats = materialize(
        games.select(F.col("id").alias("game_id"), "app_id", "game_name")
        .join(counts, "game_id", "left")
        .fillna(0, list(agg_exprs))
    )
    # n ownership rows give fewer than sqrt(2n) + 1 distinct owner counts, so an unpartitioned
    # window is safe.
    cumulative_games = F.sum("count").over(Window.orderBy(F.desc("owners")))
    ranks = (
        game_stats.groupBy("owners")
        .count()
        .select("owners", (cumulative_games - F.col("count") + 1).alias("owner_rank"))
    )
    medians = _median_playtime(ownership, game_stats.select("game_id", "players"))
    return (
        game_stats.join(medians, "game_id", "left")
        .join(ranks, "owners")
        .select(*game_stats.columns, "median_minutes", "owner_rank")
    )


def library_playtime(
    profiles: DataFrame, ownership: DataFrame, games: DataFrame
) -> DataFrame:
    """Return each profile's library size, playtime, most played game and unplayed games' value."""
    catalogue = games.select(F.col("id").alias("game_id"), "app_id", "game_name")
    minutes = F.greatest("playtime_forever", F.lit(0))
    top_game_id = F.max_by("game_id", F.struct(minutes, F.bitwise_not("app_id")))
    libraries = (
        ownership.join(catalogue, "game_id")
        .groupBy("profile_id")
        .agg(
            F.count("*").alias("owned_games"),
            F.sum(minutes).alias("total_minutes"),
            F.count_if(minutes == 0).alias("unplayed"),
            F.max(minutes).alias("top_minutes"),
            top_game_id.alias("game_id"),
        )
        .join(catalogue, "game_id")
    )
    has_playtime = F.col("total_minutes") > 0
    return (
        profiles.select(F.col("id").alias("profile_id"))
        .join(libraries, "profile_id", "left")
        .select(
            "profile_id",
            zero_if_null("owned_games").alias("owned_games"),
            zero_if_null("total_minutes").alias("total_minutes"),
            (zero_if_null("unplayed") * F.lit(GAME_PRICE))
            .cast("decimal(14,2)")
            .alias("unplayed_value"),
            F.when(has_playtime, F.col("app_id")).alias("top_app_id"),
            F.when(has_playtime, F.col("game_name")).alias("top_game_name"),
            F.try_divide("top_minutes", "total_minutes").alias("top_share"),
        )
    )


def weekly_playtime_deltas(account_games: DataFrame) -> DataFrame:
    """Compute minutes played per game and week from cumulative `build_account_games` playtimes.

    A reading's delta is its increase over the maximum of all earlier readings. A week's deltas sum
    to that week's maximum minus the prior maximum, so readings are aggregated by week before any
    window is applied and frequently listed accounts do not cause skew.
    """
    minutes = F.col("playtime_forever")
    earliest_then_highest = F.struct("fetched_at", *INPUT_KEY, F.bitwise_not(minutes))
    weekly_playtime = (
        account_games.filter(minutes.isNotNull())
        .groupBy("app_id", "account_id", utc_week("fetched_at").alias("week_start"))
        .agg(
            F.max(minutes).alias("peak"),
            F.min_by(minutes, earliest_then_highest).alias("first"),
        )
    )
    preceding_weeks = (
        Window.partitionBy("app_id", "account_id")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = F.coalesce(F.max("peak").over(preceding_weeks), "first")
    return (
        weekly_playtime.withColumn("gain", F.col("peak") - baseline)
        .filter(F.col("gain") > 0)
        .groupBy("app_id", "week_start")
        .agg(F.sum("gain").alias("minutes"), F.count("*").alias("players"))
    )


def _median_playtime(ownership: DataFrame, player_counts: DataFrame) -> DataFrame:
    """Compute the exact median playtime of each game's players from a bucketed histogram."""
    minutes = F.col("playtime_forever")
    histogram = with_preceding_aggregates(
        ownership.filter(minutes > 0).groupBy("game_id", "playtime_forever").count(),
        keys=["game_id"],
        order=[minutes],
        slices=bucket_by_number(minutes),
        sums={"shorter": F.col("count")},
    )
    preceding_count = F.col("shorter")
    cumulative_count = F.col("shorter") + F.col("count")
    is_median_bin = F.col("players").between(2 * preceding_count, 2 * cumulative_count)
    return (
        histogram.join(player_counts, "game_id")
        .filter(is_median_bin)
        .groupBy("game_id")
        .agg(F.avg(minutes).alias("median_minutes"))
    )
