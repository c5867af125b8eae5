"""Decoders that extract the required fields from each endpoint's response.

Decoding runs before the shuffle, so raw bodies never leave the task that read them. Only the
player and inventory decoders check the HTTP status. Any key read here must also be listed in
`json_pruning`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.formats import UNKNOWN_LABEL
from playledger.functions.json_values import JsonNode


def vanity(body: JsonNode) -> Column:
    """Extract the account id for a vanity name, or null if the lookup failed."""
    response = body["response"]
    return F.when(response["success"].number() == 1, response["accountid"].text())


def player(body: JsonNode) -> Column:
    """Extract the first player's attributes, or null if the response has no players."""
    players = body["response"]["players"]
    first_player = players[0]
    profile_url = first_player["profileurl"]
    attributes = F.struct(
        F.coalesce(first_player.key_count() == 0, F.lit(True)).alias("is_empty"),
        _string_or_default(first_player["personaname"], UNKNOWN_LABEL).alias(
            "nickname"
        ),
        _string_or_default(first_player["loccountrycode"], UNKNOWN_LABEL).alias(
            "country"
        ),
        _string_or_default(first_player["avatarfull"], "").alias("avatar_url"),
        profile_url.text().alias("profile_url"),
        (profile_url.is_text() | profile_url.is_null()).alias("has_url"),
    )
    return F.when(_is_status_ok() & (players.length() > 0), attributes)


def level(body: JsonNode) -> Column:
    """Extract a struct with the nullable account level, or null if the response has no level."""
    level_node = body["response"]["player_level"]
    value = level_node.integer("int")
    return F.when(
        value.isNotNull() | level_node.is_null(), F.struct(value.alias("account_level"))
    )


def games(body: JsonNode) -> Column:
    """Extract the reported and listed game counts, and flag a malformed `response` field."""
    response = body["response"]
    game_count = response["game_count"]
    return F.struct(
        (~response.is_object() & response.exists()).alias("bad_payload"),
        F.coalesce(game_count.integer("int"), F.when(~game_count.is_null(), 0)).alias(
            "reported"
        ),
        response["games"].length().alias("listed"),
    )


def inventory(body: JsonNode) -> Column:
    """Extract the asset count, or null if the response has no `assets` array."""
    return F.when(_is_status_ok(), body["assets"].length())


DECODERS: dict[str, Callable[[JsonNode], Column]] = {
    "vanity": vanity,
    "player": player,
    "level": level,
    "games": games,
    "inventory": inventory,
}


def _is_status_ok() -> Column:
    return F.col("http_status") == 200


def _string_or_default(node: JsonNode, default: str) -> Column:
    """Return the string at `node`, null for a JSON null, or `default` otherwise."""
    return F.coalesce(node.text(), F.when(~node.is_null(), default))
