"""Standalone jobs for each stage of decoding raw inputs and API responses into observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import aliases, decoding
from playledger.sources.store import TableReader


def classify_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each input as a bare id, a URL containing an id, a vanity name or other text."""
    return decoding.classify_accounts(TableReader(spark, tables_dir).inputs)


def resolve_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each input to an account id, using its own lookup response for a vanity name."""
    tables = TableReader(spark, tables_dir)
    return decoding.resolve_accounts(tables.inputs, tables.answers("vanity")).drop(
        "account_input"
    )


def decode_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each account's nickname, country and URLs, using placeholders for failed requests."""
    tables = TableReader(spark, tables_dir)
    return decoding.decode_players(tables.inputs, tables.answers("vanity", "player"))


def decode_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each account's level and flag the rows that use the fallback level of 10."""
    tables = TableReader(spark, tables_dir)
    return decoding.decode_levels(tables.inputs, tables.answers("level"))


def decode_owned_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each input's latest owned-games response into one typed row per listed game."""
    responses = TableReader(spark, tables_dir).answers("games")
    game_lists = decoding.latest_game_lists(
        responses, game_name="string", playtime_forever="int", playtime_2weeks="int"
    )
    return decoding.explode_game_lists(game_lists.drop("fetched_at"))


def value_libraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each account's reported game count and library value at 10 dollars per listed game."""
    tables = TableReader(spark, tables_dir)
    return decoding.value_libraries(tables.inputs, tables.answers("games"))


def value_inventories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each account's inventory value at 5 dollars per returned asset."""
    tables = TableReader(spark, tables_dir)
    return decoding.value_inventories(tables.inputs, tables.answers("inventory"))


def build_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one observation per input, containing its decoded account data or an error code."""
    tables = TableReader(spark, tables_dir)
    return decoding.build_observations(tables.inputs, tables.responses).drop(
        "account_input"
    )


def vanity_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group accounts that have used the same vanity names.

    When a vanity name is reassigned, inputs that use it silently start tracking another account.
    """
    tables = TableReader(spark, tables_dir)
    return aliases.group_aliases(
        decoding.resolve_accounts(tables.inputs, tables.answers("vanity"))
    )
