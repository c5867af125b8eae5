"""Game and library analytics based on the ownership table and owned-games responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import cooccurrence, decoding, libraries
from playledger.sources.store import TableReader


def game_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the games in the catalogue by owner count, including player counts and playtime."""
    tables = TableReader(spark, tables_dir)
    return libraries.game_popularity(tables.games, tables.ownership)


def library_playtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each library: size, playtime, most-played game and value of unplayed games."""
    tables = TableReader(spark, tables_dir)
    return libraries.library_playtime(tables.profiles, tables.ownership, tables.games)


def games_owned_together(
    spark: SparkSession, tables_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most frequently co-owned games for each game."""
    return cooccurrence.compute_game_cooccurrence(
        TableReader(spark, tables_dir).ownership, limit
    )


def playtime_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute minutes played per game and week from cumulative playtime in successive responses."""
    tables = TableReader(spark, tables_dir)
    account_games = decoding.build_account_games(
        tables.inputs,
        tables.answers("vanity"),
        tables.answers("games"),
        playtime_forever="bigint",
    )
    return libraries.weekly_playtime_deltas(account_games)
