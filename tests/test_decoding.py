"""Test input and response decoding against hand-computed results. Malformed bodies are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from playledger.operators import decoding
from playledger.schemas import INPUTS, RESPONSES
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import account, day, make_df
from tests.comparison import collect_sorted_rows

ACCOUNT_ID = account(4)
PROFILE_URL = f"https://community.example/profiles/{ACCOUNT_ID}"
VANITY_URL = "https://community.example/id/made_up"


def make_inputs_df(spark, account_inputs):
    rows = [
        {
            "session_id": 1,
            "parse_time": day(1, 0.5),
            "input_pos": pos,
            "account_input": text,
        }
        for pos, text in enumerate(account_inputs)
    ]
    return make_df(spark, INPUTS, rows)


def answer(input_pos, endpoint, body, status=200, seconds=1):
    return {
        "session_id": 1,
        "input_pos": input_pos,
        "endpoint": endpoint,
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        "fetched_at": day(1, seconds),
    }


@pytest.fixture
def check(spark):
    """Return a helper that decodes each (status, body, *expected) case and checks the given columns."""

    def assert_decoded(decoder, endpoint, columns, cases, account_input=ACCOUNT_ID):
        responses = [
            answer(n, endpoint, body, status)
            for n, (status, body, *_) in enumerate(cases)
        ]
        decoded_df = decoder(
            make_inputs_df(spark, [account_input] * len(cases)),
            make_df(spark, RESPONSES, responses),
        )
        expected = [(pos, *case[2:]) for pos, case in enumerate(cases)]
        assert collect_sorted_rows(decoded_df, "input_pos", *columns) == expected

    return assert_decoded


def test_inputs_are_classified_by_first_matching_rule(spark):
    cases = [
        (ACCOUNT_ID, "bare_id", ACCOUNT_ID),
        (ACCOUNT_ID + "\n", "bare_id", ACCOUNT_ID + "\n"),
        ("٣" * 17, "bare_id", "٣" * 17),
        (f"{PROFILE_URL}/games?x=1", "url_id", ACCOUNT_ID),
        ("https://community.example/id/12345", "url_id", "12345"),
        ("https://community.example/profiles/abc", "vanity", "abc"),
        ("https://community.example/id/made-up", "vanity", "made"),
        ("community.example/id/a community.example/id/b", "vanity", "a"),
    ]
    unmatched = [
        ACCOUNT_ID + "\r",
        ACCOUNT_ID[1:],
        " " + ACCOUNT_ID,
        "https://COMMUNITY.example/id/abc",
        "",
        None,
    ]
    cases += [(text, "pass_through", text) for text in unmatched]
    classified_df = decoding.classify_accounts(
        make_inputs_df(spark, [case[0] for case in cases])
    )
    expected = [(pos, *case[1:]) for pos, case in enumerate(cases)]
    assert collect_sorted_rows(classified_df, "input_pos", "kind", "token") == expected


def test_vanity_resolution_requires_numeric_success_and_string_id(check):
    cases = [
        (200, {"response": {"success": 1, "accountid": ACCOUNT_ID}}, ACCOUNT_ID),
        (500, {"response": {"success": 1.0, "accountid": ACCOUNT_ID}}, ACCOUNT_ID),
        (200, {"response": {"success": "1", "accountid": ACCOUNT_ID}}, None),
        (200, {"response": {"success": True, "accountid": ACCOUNT_ID}}, None),
        (200, {"response": {"success": 1, "accountid": int(ACCOUNT_ID)}}, None),
        (200, {"response": {"success": 1, "accountid": ""}}, None),
        (200, {"response": {"success": 42}}, None),
    ]
    check(
        decoding.resolve_accounts,
        "vanity",
        ["account_id"],
        cases,
        account_input=VANITY_URL,
    )


def test_players_fall_back_per_field_and_per_record(check):
    def make_body(*players):
        return {"response": {"players": players}}

    placeholder = ("placeholder", "User_00000004", "Unknown", "", PROFILE_URL)
    null_fields = dict.fromkeys(
        ["personaname", "loccountrycode", "avatarfull", "profileurl"]
    )
    cases = [
        (
            200,
            make_body({"personaname": "ann"}, {}),
            "found",
            "ann",
            "Неизвестно",
            "",
            PROFILE_URL,
        ),
        (200, make_body(null_fields), "found", None, None, None, None),
        (
            200,
            make_body(dict.fromkeys(null_fields, 7)),
            "found",
            "Неизвестно",
            "Неизвестно",
            "",
            PROFILE_URL,
        ),
        (200, make_body(), *placeholder),
        (500, make_body({"personaname": "ann"}), *placeholder),
        (None, None, *placeholder),
        (200, make_body({}), "empty_player", None, None, None, None),
        (200, make_body(None), "empty_player", None, None, None, None),
    ]
    columns = ["outcome", "nickname", "country", "avatar_url", "profile_url"]
    check(decoding.decode_players, "player", columns, cases)


def test_level_defaults_unless_integer_or_json_null(check):
    def make_body(literal):
        return '{"response": {"player_level": %s}}' % literal

    cases = [
        (200, make_body(0), 0, False),
        (500, make_body(7), 7, False),
        (200, make_body("null"), None, False),
    ]
    invalid = [
        make_body('"7"'),
        make_body("7.0"),
        make_body("7e0"),
        make_body(2**31),
        "{}",
        "<html>",
        "",
        None,
    ]
    malformed = [
        make_body(7)[:-1],
        make_body(7) + "}",
        make_body(7) + "]",
        make_body(7) + ",1",
        make_body(7) + " ok",
    ]
    cases += [(200, body, 10, True) for body in invalid + malformed]
    check(decoding.decode_levels, "level", ["account_level", "defaulted"], cases)


def test_libraries_use_reported_count_and_value_listed_games(check):
    cases = [
        (
            200,
            {"response": {"game_count": 5, "games": [{"appid": 1}, None]}},
            5,
            20,
            False,
        ),
        (503, {"response": {"game_count": None, "games": [1]}}, None, 10, False),
        (200, {"response": {"game_count": "5", "games": {"a": 1}}}, 0, 0, False),
        (200, {"response": {}}, 0, 0, False),
        (200, {"error": "busy"}, 0, 0, False),
        (200, {"response": None}, None, None, True),
        (200, {"response": []}, None, None, True),
    ]
    check(
        decoding.value_libraries,
        "games",
        ["games_count", "library_value", "bad_payload"],
        cases,
    )


def test_inventories_require_status_200_and_are_not_capped(check):
    cases = [
        (200, {"assets": [{}] * 60, "total_inventory_count": 3}, True, 300),
        (200, {"assets": []}, True, 0),
        (403, {"assets": [{}]}, False, 0),
        (200, {"assets": None}, False, 0),
        (200, "null", False, 0),
    ]
    check(decoding.value_inventories, "inventory", ["usable", "inventory_value"], cases)


def test_extra_keys_exceeding_variant_parser_limits_are_ignored(check):
    def make_body(extra):
        return '{"x": %s, "response": {"player_level": 7}}' % extra

    def nest_json(depth, leaf='"]"'):
        return '[{"a":' * depth + leaf + "}]" * depth

    valid = [
        '1, "x": 2',
        f'"{"p" * 21_000_000}"',
        "9" * 5000,
        nest_json(501),
        nest_json(50_000),
    ]
    malformed = [
        "NaN",
        nest_json(50_000, "nul"),
        nest_json(50_000)[:-2],
        "1" + nest_json(50_000),
        "01",
    ]
    cases = [(200, make_body(extra), 7) for extra in valid] + [
        (200, make_body(x), 10) for x in malformed
    ]
    cases += [
        (200, '{"response": {"player_level": 1, "player_level": 7}}', 7),
        (200, make_body(1) + ',"playledger: end of body ✓"]', 10),
    ]
    check(decoding.decode_levels, "level", ["account_level"], cases)


def test_inventory_exceeding_variant_size_limit_is_counted(check):
    body = '{"assets": [%s]}' % ",".join(['{"assetid": "%s"}' % ("1" * 1000)] * 140_000)
    check(
        decoding.value_inventories, "inventory", ["asset_count"], [(200, body, 140_000)]
    )


def test_oversized_value_in_decoded_field_raises(check):
    body = {"response": {"players": [{"personaname": "n" * 21_000_000}]}}
    with pytest.raises(PySparkException, match="too large to decode"):
        check(decoding.decode_players, "player", ["outcome"], [(200, body, "found")])


def test_fallback_parser_matches_variant_parser(spark):
    def decode(responses):
        inputs_df = make_df(spark, INPUTS, tables[INPUTS])
        responses_df = make_df(spark, RESPONSES, responses)
        game_lists_df = decoding.latest_game_lists(
            responses_df,
            game_name="string",
            playtime_forever="int",
            playtime_2weeks="bigint",
        )
        return collect_sorted_rows(
            decoding.build_observations(inputs_df, responses_df)
        ), collect_sorted_rows(game_lists_df)

    def add_duplicate_key(body):
        is_object = body and body.startswith("{") and '"' in body
        return '{"x": 1, "x": 2,' + body[1:] if is_object else body

    tables = generate_edge_case_tables(seed=7)
    duplicate_key_rows = [
        row | {"body": add_duplicate_key(row["body"])} for row in tables[RESPONSES]
    ]
    assert decode(duplicate_key_rows) == decode(tables[RESPONSES])


def test_asset_price_is_configurable(spark):
    responses_df = make_df(
        spark, RESPONSES, [answer(0, "inventory", {"assets": [{}] * 3})]
    )
    observations_df = decoding.build_observations(
        make_inputs_df(spark, [ACCOUNT_ID]), responses_df, asset_price=Decimal("0.35")
    )
    assert collect_sorted_rows(observations_df, "inventory_value") == [
        (Decimal("1.05"),)
    ]


def test_uses_latest_attempt_even_if_earlier_attempt_succeeded(spark):
    success = answer(0, "level", {"response": {"player_level": 7}}, seconds=1)
    timeout = answer(0, "level", None, status=None, seconds=2)
    responses_df = make_df(spark, RESPONSES, [timeout, success, success])
    levels_df = decoding.decode_levels(
        make_inputs_df(spark, [ACCOUNT_ID]), responses_df
    )
    assert collect_sorted_rows(levels_df, "account_level") == [(10,)]


def test_observations_report_first_applicable_error(spark):
    empty_player = {"response": {"players": [{}]}}
    long_country = {"response": {"players": [{"loccountrycode": "x" * 11}]}}
    responses = [
        answer(1, "player", empty_player),
        answer(2, "player", empty_player),
        answer(2, "games", {"response": None}),
        answer(3, "player", long_country),
        answer(3, "games", {"response": None}),
        answer(4, "player", long_country),
        answer(4, "badges", "{}", seconds=9.9),
    ]
    observations_df = decoding.build_observations(
        make_inputs_df(
            spark, [ACCOUNT_ID, VANITY_URL, ACCOUNT_ID, ACCOUNT_ID, ACCOUNT_ID]
        ),
        make_df(spark, RESPONSES, responses),
    )
    columns = ["input_pos", "error_code", "nickname", "account_level", "parsed_at"]
    assert collect_sorted_rows(observations_df, *columns) == [
        (0, None, "User_00000004", 10, day(1)),
        (1, "unresolved_id", None, None, day(1, 1)),
        (2, "empty_player", None, None, day(1, 1)),
        (3, "bad_payload", None, None, day(1, 1)),
        (4, "invalid_value", None, None, day(1, 9)),
    ]


def test_exploded_games_preserve_positions_and_null_mistyped_fields(spark):
    games = [
        {"appid": 2**40, "name": 'a "é"', "playtime_forever": 2**31},
        None,
        {"appid": "3"},
    ]
    responses_df = make_df(
        spark, RESPONSES, [answer(0, "games", {"response": {"games": games}})]
    )
    game_lists_df = decoding.parse_game_lists(
        responses_df.select("body"), game_name="string", playtime_forever="int"
    )
    assert collect_sorted_rows(decoding.explode_game_lists(game_lists_df)) == [
        (1, 2**40, 'a "é"', None),
        (2, None, None, None),
        (3, None, None, None),
    ]
