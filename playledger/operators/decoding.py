"""Decode account lists and raw API responses into one validated observation per input.

When a call was retried, only the latest attempt is used, even if an earlier one was better. A call
without a usable response yields fallback values and does not fail its input.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions import accounts, payloads
from playledger.functions.constraints import first_violated_rule, observation_rules
from playledger.functions.formats import null_if_empty
from playledger.functions.json_values import JsonNode, parse_bodies
from playledger.functions.measures import FALLBACK_LEVEL, zero_if_null
from playledger.functions.times import truncate_to_seconds
from playledger.operators.ordering import get_latest_rows
from playledger.schemas import ENDPOINTS, INPUT_KEY, MEASURES, SNAPSHOTS

# Flat estimates in dollars; no market prices are used.
GAME_PRICE = Decimal("10.00")
ASSET_PRICE = Decimal("5.00")

# Placeholder player values. The nickname is the prefix plus the last digits of the account id.
PLACEHOLDER_NICKNAME_PREFIX = "User_"
PLACEHOLDER_NICKNAME_DIGITS = 8
PLACEHOLDER_COUNTRY = "Unknown"

_PLAYER_FIELDS = ["nickname", "country", "avatar_url", "profile_url"]
# Maps each game column to its JSON key.
_GAME_KEYS = {
    "app_id": "appid",
    "game_name": "name",
    "playtime_forever": "playtime_forever",
    "playtime_2weeks": "playtime_2weeks",
}


def classify_accounts(inputs: DataFrame) -> DataFrame:
    """Return each input's `kind` and `token` (the name or id in a URL, otherwise the raw text)."""
    account_input = F.col("account_input")
    token = F.col("token")
    return (
        inputs.dropDuplicates(INPUT_KEY)
        .withColumn("token", accounts.link_token(account_input))
        .select(
            *INPUT_KEY,
            accounts.entry_kind(account_input, token).alias("kind"),
            F.coalesce(token, account_input).alias("token"),
        )
    )


def resolve_accounts(inputs: DataFrame, responses: DataFrame) -> DataFrame:
    """Resolve each input to an `account_id`, or null if it is empty or its vanity lookup failed."""
    resolved = _with_account(_join_endpoint_responses(inputs, responses, "vanity"))
    return resolved.select(*INPUT_KEY, "account_input", "vanity_name", "account_id")


def decode_players(inputs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the nickname, country, URLs and call `outcome` for each resolved input."""
    resolved = _with_account(
        _join_endpoint_responses(inputs, responses, "vanity", "player")
    )
    players = _with_player(resolved.filter(F.col("account_id").isNotNull()))
    return players.select(*INPUT_KEY, "account_id", "outcome", *_PLAYER_FIELDS)


def decode_levels(inputs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each input's account level and whether the fallback was used."""
    levels = _with_level(_join_endpoint_responses(inputs, responses, "level"))
    return levels.select(*INPUT_KEY, "account_level", "defaulted")


def value_libraries(
    inputs: DataFrame, responses: DataFrame, game_price: Decimal = GAME_PRICE
) -> DataFrame:
    """Return each input's reported game count and the value of the games actually listed."""
    libraries = _with_library(
        _join_endpoint_responses(inputs, responses, "games"), game_price
    )
    return libraries.select(*INPUT_KEY, "games_count", "library_value", "bad_payload")


def value_inventories(
    inputs: DataFrame, responses: DataFrame, asset_price: Decimal = ASSET_PRICE
) -> DataFrame:
    """Return the asset count and inventory value for each input."""
    inventories = _with_inventory(
        _join_endpoint_responses(inputs, responses, "inventory"), asset_price
    )
    return inventories.select(*INPUT_KEY, "usable", "asset_count", "inventory_value")


def build_observations(
    inputs: DataFrame,
    responses: DataFrame,
    game_price: Decimal = GAME_PRICE,
    asset_price: Decimal = ASSET_PRICE,
) -> DataFrame:
    """Build one row per input with its decoded account data, or an error code if it failed.

    Responses are scanned and parsed once for all five endpoints. Successful rows satisfy the
    store's constraints. `parsed_at` is the input's latest response time, or else the run's start.
    """
    decoded = (
        _join_latest_responses(inputs, responses, ENDPOINTS)
        .transform(_with_account)
        .transform(_with_player)
        .transform(_with_level)
        .transform(_with_library, game_price)
        .transform(_with_inventory, asset_price)
    )
    error_rules = {
        "unresolved_id": F.col("account_id").isNull(),
        "empty_player": F.col("outcome") == "empty_player",
        "bad_payload": F.col("bad_payload"),
        "invalid_value": first_violated_rule(observation_rules()).isNotNull(),
    }
    is_success = F.col("error_code").isNull()
    result_cols = {name: F.col(name) for name in ["account_id", *_PLAYER_FIELDS]}
    result_cols |= {
        name: F.col(name).try_cast(SNAPSHOTS.columns[name]) for name in MEASURES
    }
    return decoded.withColumn("error_code", first_violated_rule(error_rules)).select(
        *INPUT_KEY,
        "account_input",
        is_success.alias("success"),
        "error_code",
        *(F.when(is_success, value).alias(name) for name, value in result_cols.items()),
        truncate_to_seconds(F.coalesce("last_answered", "parse_time")).alias(
            "parsed_at"
        ),
    )


def parse_game_lists(responses: DataFrame, **fields: str) -> DataFrame:
    """Replace each response's `body` with a `games` array, or null if it has no game list.

    Each game has an `app_id`. `fields` maps additional fields to their types, for example
    `playtime_forever="int"`. Values that do not match their type become null.
    """
    fields = {"app_id": "bigint", **fields}

    def to_game_struct(game: dict[str, JsonNode]) -> Column:
        def read_field(name: str, data_type: str) -> Column:
            node = game[_GAME_KEYS[name]]
            return (
                node.text() if data_type == "string" else node.integer(data_type)
            ).alias(name)

        return F.struct(*(read_field(*field) for field in fields.items()))

    parsed, body = parse_bodies(responses)
    games = body["response"]["games"].records(
        [_GAME_KEYS[name] for name in fields], to_game_struct
    )
    return parsed.select(*responses.drop("body").columns, games.alias("games"))


def latest_game_lists(responses: DataFrame, **fields: str) -> DataFrame:
    """Return each input's latest game list and its fetch time, without shuffling raw bodies."""
    game_responses = responses.filter(F.col("endpoint") == "games").select(
        *INPUT_KEY, "fetched_at", "body"
    )
    return get_latest_rows(
        parse_game_lists(game_responses, **fields), INPUT_KEY, ["fetched_at"]
    )


def explode_game_lists(game_lists: DataFrame) -> DataFrame:
    """Explode the output of `parse_game_lists` into one row per game, with a 1-based `entry_no`."""
    other_cols = game_lists.drop("games").columns
    exploded = game_lists.select(
        *other_cols, F.posexplode_outer("games").alias("index", "game")
    )
    # A non-outer explode would add a filter on the array, making Spark parse every body again.
    games = exploded.filter(F.col("index").isNotNull())
    return games.select(*other_cols, (F.col("index") + 1).alias("entry_no"), "game.*")


def build_account_games(
    inputs: DataFrame,
    vanity_responses: DataFrame,
    game_responses: DataFrame,
    **fields: str,
) -> DataFrame:
    """Return one row per game in each input's latest game list, with the input's `account_id`.

    Games without an `app_id` are dropped. Accounts are joined before the explode, while there is
    still only one row per list.
    """
    account_ids = (
        resolve_accounts(inputs, vanity_responses)
        .select(*INPUT_KEY, "account_id")
        .dropna()
    )
    game_lists = latest_game_lists(game_responses, **fields).join(
        account_ids, INPUT_KEY
    )
    return explode_game_lists(game_lists).filter(F.col("app_id").isNotNull())


def _join_endpoint_responses(
    inputs: DataFrame, responses: DataFrame, *endpoints: str
) -> DataFrame:
    return _join_latest_responses(
        inputs, responses.filter(F.col("endpoint").isin(*endpoints)), endpoints
    )


def _join_latest_responses(
    inputs: DataFrame, responses: DataFrame, endpoints: Sequence[str]
) -> DataFrame:
    """Deduplicate the inputs and add a column per endpoint with its latest decoded response."""
    parsed, body = parse_bodies(responses)

    def when_endpoint(endpoint: str, value: Column) -> Column:
        return F.when(F.col("endpoint") == endpoint, value)

    decoded = parsed.select(
        *INPUT_KEY,
        "endpoint",
        "fetched_at",
        *(
            when_endpoint(name, payloads.DECODERS[name](body)).alias(name)
            for name in endpoints
        ),
    )
    latest = decoded.groupBy(*INPUT_KEY).agg(
        F.max("fetched_at").alias("last_answered"),
        *(
            F.max_by(name, when_endpoint(name, F.col("fetched_at"))).alias(name)
            for name in endpoints
        ),
    )
    return inputs.dropDuplicates(INPUT_KEY).join(latest, INPUT_KEY, "left")


def _with_account(answered: DataFrame) -> DataFrame:
    is_vanity = F.col("vanity_name").isNotNull()
    account_id = F.when(is_vanity, F.col("vanity")).otherwise(
        F.coalesce("token", "account_input")
    )
    return (
        answered.withColumn("token", accounts.link_token(F.col("account_input")))
        .withColumn("vanity_name", accounts.vanity_name(F.col("token")))
        .withColumn("account_id", null_if_empty(account_id))
    )


def _with_player(answered: DataFrame) -> DataFrame:
    player = F.col("player")
    id_suffix = F.right("account_id", F.lit(PLACEHOLDER_NICKNAME_DIGITS))
    default_url = F.concat(F.lit(accounts.PROFILE_URL_PREFIX), "account_id")
    placeholder = {
        "nickname": F.concat(F.lit(PLACEHOLDER_NICKNAME_PREFIX), id_suffix),
        "country": F.lit(PLACEHOLDER_COUNTRY),
        "avatar_url": F.lit(""),
        "profile_url": default_url,
    }
    fields = {name: player[name] for name in _PLAYER_FIELDS}
    fields["profile_url"] = F.when(player["has_url"], player["profile_url"]).otherwise(
        default_url
    )
    is_missing = player.isNull()
    is_empty = player["is_empty"]
    outcome = (
        F.when(is_missing, "placeholder")
        .when(is_empty, "empty_player")
        .otherwise("found")
    )
    return answered.withColumn("outcome", outcome).withColumns(
        {
            name: F.when(is_missing, placeholder[name]).when(~is_empty, fields[name])
            for name in fields
        }
    )


def _with_level(answered: DataFrame) -> DataFrame:
    is_defaulted = F.col("level").isNull()
    level = F.when(is_defaulted, FALLBACK_LEVEL).otherwise(F.col("level.account_level"))
    return answered.withColumns({"account_level": level, "defaulted": is_defaulted})


def _with_library(answered: DataFrame, game_price: Decimal) -> DataFrame:
    games = F.col("games")
    bad_payload = games["bad_payload"].eqNullSafe(True)
    return answered.withColumns(
        {
            "games_count": F.when(games.isNull(), 0).when(
                ~bad_payload, games["reported"]
            ),
            "library_value": F.when(
                ~bad_payload, _estimate_value(games["listed"], game_price)
            ),
            "bad_payload": bad_payload,
        }
    )


def _with_inventory(answered: DataFrame, asset_price: Decimal) -> DataFrame:
    asset_count = F.col("inventory")
    return answered.withColumns(
        {
            "usable": asset_count.isNotNull(),
            "asset_count": zero_if_null(asset_count),
            "inventory_value": _estimate_value(asset_count, asset_price),
        }
    )


def _estimate_value(item_count: Column, unit_price: Decimal) -> Column:
    return (zero_if_null(item_count) * F.lit(unit_price)).cast("decimal(14,2)")
