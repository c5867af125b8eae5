"""A small set of tables in which nearly every row is an edge case.

Values are sampled from short lists, so ties, nulls and duplicates are common. All data is
synthetic, including the malformed JSON.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from playledger import schemas
from playledger.schemas import TableSpec
from tests.builders import account

# Timestamps near midnight, month ends and both DST transitions of the test session's time zone.
_TIMESTAMPS = [
    datetime(*parts, tzinfo=timezone.utc)
    for parts in [
        (2023, 11, 5, 5, 30),
        (2023, 11, 5, 6, 30),
        (2023, 12, 31, 23, 59, 59, 999_999),
        (2024, 1, 1),
        (2024, 1, 1, 0, 10),
        (2024, 2, 9, 2, 30),
        (2024, 2, 29, 12),
        (2024, 3, 9, 12),
        (2024, 3, 10, 2, 30),
    ]
]
_DELAYS = [
    timedelta(seconds=s)
    for s in (-1, 0, 0.25, 0.5, 600, 172_800, 172_800.000001, 500_000)
]
_NAMES = [
    None,
    "",
    "ann",
    "Ann ",
    "None",
    'a"b\\: c',
    "one\r\n  1.1 two ",
    "é😀",
    "я" * 255,
]
_COUNTRIES = [None, "", "DE", "DE", "de", "all", "Unknown", "Неизвестно"]
_STATUSES = ["success"] * 6 + ["failed", "pending", "Success", None]
_AMOUNTS = [
    None,
    "0",
    "0",
    "5",
    "10",
    "10",
    "-5",
    "0.50",
    "2.50",
    "1234.56",
    "99999999.99",
]
_COUNTS = [None, 0, 0, 1, 3, 10, 10, 13, -2, 2**31 - 1]
_ACCOUNTS = [*map(account, range(1, 9)), "￿", "😀", " 7", "x" * 50]
_ENTRIES = [
    *_ACCOUNTS * 2,
    *(f"https://community.example/id/name_{number}" for number in range(8)),
    f"community.example/profiles/{account(1)}/games",
    "community.example/id/-community.example/id/77-x",
    "https://COMMUNITY.example/id/abc",
    account(2) + "\n",
    account(2) + "\r",
    "１" * 17,
    "y" * 51,
    "",
    None,
]
_ABSENT = object()
_EDGE_CASE_JSON = [
    _ABSENT,
    None,
    True,
    "7",
    7.0,
    1.5,
    2**31,
    2**70,
    -3,
    [],
    {},
    [1],
    "[1]",
]


def generate_edge_case_tables(seed: int) -> dict[TableSpec, list[dict]]:
    """Generate rows for all source tables, enforcing little beyond key and not-null constraints."""
    generator = _RandomDataGenerator(seed)
    inputs = generator.inputs()
    return {
        schemas.INPUTS: generator.with_copies(inputs),
        schemas.RESPONSES: generator.with_copies(generator.responses(inputs)),
        schemas.OBSERVATIONS: generator.with_copies(generator.observations()),
        schemas.IMPORTS: generator.with_copies(generator.imports()),
        schemas.DELETE_REQUESTS: generator.delete_requests(),
        schemas.SESSIONS: generator.sessions(),
        schemas.PROFILES: generator.profiles(),
        schemas.SNAPSHOTS: generator.snapshots(),
        schemas.GAMES: generator.games(),
        schemas.OWNERSHIP: generator.ownership(),
        schemas.RECORDINGS: generator.with_copies(generator.recordings()),
    }


class _RandomDataGenerator(random.Random):
    def row(self, **choices) -> dict:
        """Build a row by sampling one value from each list and passing other values through."""
        return {
            k: self.choice(v) if isinstance(v, list) else v for k, v in choices.items()
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def sessions(self) -> list[dict]:
        return [
            self.row(
                id=session_id,
                parse_time=[None, *_TIMESTAMPS],
                parse_time_display=[None, "shown\ntime", "01.01.2024 00:00:00"],
                total_profiles=[None, 0, 3, 3, 3],
                successful_profiles=[None, 0, 3, 3, 2**31 - 1],
                failed_profiles=[None, 0, 0, 0, 3],
                status="pending" if session_id in (3, 19) else _STATUSES,
                updated_at=[None, *_TIMESTAMPS],
            )
            for session_id in range(20)
        ]

    def profiles(self) -> list[dict]:
        return [
            self.row(
                id=profile_id,
                account_id=account_id,
                nickname=_NAMES,
                country=_COUNTRIES,
                avatar_url=[None, "", " ", "picture"],
                account_level=_COUNTS,
                profile_url=[None, "", "page"],
                first_seen=[None, *_TIMESTAMPS],
                last_updated=[None, *_TIMESTAMPS],
            )
            for profile_id, account_id in enumerate(self.sample(_ACCOUNTS, 9))
        ]

    def snapshots(self) -> list[dict]:
        pairs = [
            (session_id, profile_id)
            for session_id in range(1, 22)
            for profile_id in range(11)
        ]
        placeholder = dict(zip(schemas.MEASURES, [10, 0, 0, 0]))
        return [
            self.row(
                id=snapshot_id,
                session_id=session_id,
                profile_id=profile_id,
                **(placeholder if self.random() < 0.15 else self.measures()),
                parsed_at=[None, *_TIMESTAMPS],
                status=_STATUSES,
                error_message=_NAMES,
            )
            for snapshot_id, (session_id, profile_id) in enumerate(
                self.sample(pairs, 150)
            )
        ]

    def measures(self, counts: list = _COUNTS, amounts: list = _AMOUNTS) -> dict:
        return dict(zip(schemas.MEASURES, [counts, counts, amounts, amounts]))

    def games(self) -> list[dict]:
        return [
            self.row(
                id=game_id,
                app_id=20 - game_id,
                game_name=_NAMES[1:],
                created_at=[None, *_TIMESTAMPS],
            )
            for game_id in range(16)
        ]

    def ownership(self) -> list[dict]:
        pairs = [
            (profile_id, game_id)
            for profile_id in range(1, 13)
            for game_id in range(2, 19)
        ]
        return [
            self.row(
                profile_id=profile_id,
                game_id=game_id,
                playtime_forever=_COUNTS,
                playtime_2weeks=_COUNTS,
                first_seen=[None, *_TIMESTAMPS],
                last_played=[None, *_TIMESTAMPS],
            )
            for profile_id, game_id in pairs
            if self.random() < profile_id / 12
        ]

    def delete_requests(self) -> list[dict]:
        return [
            self.row(
                request_id=request_id,
                session_id=[None, None, 2, 21, 99],
                profile_id=[None, None, 1, 10, 99],
                game_id=[None, None, 3, 18, 99],
            )
            for request_id in range(8)
        ]

    def imports(self) -> list[dict]:
        counts = [*_COUNTS, -(2**31), 2**31]
        amounts = [*_AMOUNTS, "0.005", "-0.005", "99999999.9949", "-99999999.995"]
        return [
            self.row(
                line_no=line_no,
                session_id=[None, 99, *range(5)],
                profile_id=[None, *range(11)],
                **self.measures(counts, amounts),
                parsed_at=[None, None, *_TIMESTAMPS],
                status=_STATUSES,
                error_message=_NAMES,
            )
            for line_no in range(120)
        ]

    def observations(self) -> list[dict]:
        return [
            self.row(
                session_id=session_id,
                input_pos=position,
                account_input=_ENTRIES,
                success=False if session_id == 23 else [True, True, False],
                error_code=[None, "unresolved_id", "bad_payload"],
                account_id=[None, "z" * 51, *_ACCOUNTS, *[account(1)] * 8],
                nickname=[*_NAMES, "я" * 256, *["ann"] * 10],
                country=[*_COUNTRIES, "Неизвестно!", *["DE"] * 8],
                avatar_url=[None, "", "picture"],
                **self.measures(amounts=[*_AMOUNTS, "-100000000"]),
                profile_url=[None, "page"],
                parsed_at=_TIMESTAMPS,
            )
            for session_id in range(17, 24)
            for position in self.sample(range(-20_000, 60_000, 1000), 20)
        ]

    def inputs(self) -> list[dict]:
        start_times = {
            session_id: self.choice(_TIMESTAMPS[-4:]) for session_id in range(17, 24)
        }
        return [
            self.row(
                session_id=session_id,
                parse_time=start_time,
                input_pos=position,
                account_input=_ENTRIES,
            )
            for session_id, start_time in start_times.items()
            for position in self.sample(range(-20_000, 60_000, 1000), 30)
        ]

    def responses(self, inputs: list[dict]) -> list[dict]:
        unmatched_entry = {
            "session_id": 99,
            "input_pos": 1,
            "parse_time": _TIMESTAMPS[0],
        }
        return [
            self.row(
                session_id=entry["session_id"],
                input_pos=entry["input_pos"],
                endpoint=endpoint,
                http_status=[None, 429, 503, *[200] * 9],
                body=self.body(endpoint),
                fetched_at=entry["parse_time"] + delay,
            )
            for entry in [*inputs[5:], unmatched_entry]
            for endpoint in [*schemas.ENDPOINTS, self.choice(["Level", "", "a/б"])]
            for delay in self.sample(_DELAYS, self.choice([0, 1, 1, 1, 2, 3]))
        ]

    def recordings(self) -> list[dict]:
        return [
            self.row(
                recording_id=recording_id,
                endpoint=endpoint,
                lookup_key=(
                    [f"name_{n}" for n in range(7)]
                    if endpoint == "vanity"
                    else _ACCOUNTS
                ),
                recorded_at=self.choice(_TIMESTAMPS[-5:])
                + self.choice(_DELAYS[:3] + _DELAYS[-1:]),
                latency_ms=[None, *[80] * 5, 10_000, 10_001, 15_001],
                http_status=[None, 429, *[200] * 9],
                body=self.body(endpoint),
            )
            for recording_id, endpoint in enumerate([*schemas.ENDPOINTS, "Level"] * 40)
        ]

    def body(self, endpoint: str) -> str | None:
        text = json.dumps(
            self.document(endpoint),
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )
        malformed_bodies = [
            None,
            "",
            "null",
            "[]",
            "<html>",
            text[:-1],
            text + "}",
            text + "]",
            text * 2,
        ]
        return self.choice(malformed_bodies) if self.random() < 0.12 else text

    def document(self, endpoint: str) -> dict:
        if endpoint == "inventory":
            return self.object(assets=self.array(lambda: {"assetid": "1"}), total=3)
        if endpoint == "vanity":
            success = self.choice([1, 1, 1, 1.0, 42, "1"])
            response = self.object(
                success=success, accountid=self.choice(["", *_ACCOUNTS])
            )
        elif endpoint == "player":
            response = self.object(players=self.array(self.player))
        elif endpoint == "games":
            response = self.object(
                game_count=self.randrange(9), games=self.array(self.game)
            )
        else:
            response = self.object(player_level=self.randrange(20))
        return self.object(response=response)

    def player(self) -> dict:
        return self.object(
            personaname=self.choice([*_NAMES, "я" * 256]),
            loccountrycode=self.choice(_COUNTRIES),
            avatarfull="picture",
            profileurl="page",
        )

    def game(self) -> dict:
        return self.object(
            appid=self.randrange(8),
            name=self.choice([*_NAMES, "😀" * 500, "n" * 501]),
            playtime_forever=self.randrange(50),
            playtime_2weeks=self.randrange(5),
        )

    def object(self, **fields) -> dict:
        """Build a JSON object in which about one field in eight is missing or has the wrong type."""
        fuzzed_fields = {
            k: self.choice(_EDGE_CASE_JSON) if self.random() < 0.12 else v
            for k, v in fields.items()
        }
        return {
            key: value for key, value in fuzzed_fields.items() if value is not _ABSENT
        }

    def array(self, make_element) -> list:
        indices = range(self.choice([0, 1, 2, 3, 6, 6]))
        return [
            self.choice(_EDGE_CASE_JSON[1:]) if self.random() < 0.1 else make_element()
            for _ in indices
        ]
