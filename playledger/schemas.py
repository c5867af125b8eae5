"""Explicit schemas, defaults and keys for all tables. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Identifies one input of a session. Rows in a table that share this key are redelivered duplicates.
INPUT_KEY = ["session_id", "input_pos"]
# Identifies one platform API call, which may have multiple attempts.
CALL_KEY = [*INPUT_KEY, "endpoint"]
# Sort order for the observations of an account.
OBSERVATION_ORDER = ["parsed_at", *INPUT_KEY]

ENDPOINTS = ["vanity", "player", "level", "games", "inventory"]
STATUSES = ["success", "failed", "pending"]

# Profiles store the latest observation's attributes; snapshots store each observation's measures.
ATTRIBUTES = ["nickname", "country", "avatar_url", "account_level", "profile_url"]
MEASURES = ["account_level", "games_count", "library_value", "inventory_value"]


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's column types, default values for missing columns, and key constraints."""

    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, object] = field(default_factory=dict)
    unique_keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: Mapping[str, TableSpec] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast `df` to exactly this table's schema, followed by `extra_cols`.

        Missing columns are filled with their default, or null. Existing nulls are preserved.
        """
        input_cols = set(df.columns)
        exprs = {
            name: F.col(name) if name in input_cols else F.lit(self.defaults.get(name))
            for name in self.columns
        }
        return df.select(
            *(
                expr.cast(self.columns[name]).alias(name)
                for name, expr in exprs.items()
            ),
            *extra_cols,
        )


INPUTS = TableSpec(
    "account_inputs",
    {
        "session_id": "bigint",
        "parse_time": "timestamp",
        "input_pos": "bigint",
        "account_input": "string",
    },
)

RESPONSES = TableSpec(
    "api_responses",
    {
        "session_id": "bigint",
        "input_pos": "bigint",
        "endpoint": "string",
        "http_status": "int",
        "body": "string",
        "fetched_at": "timestamp",
    },
)

RECORDINGS = TableSpec(
    "platform_recordings",
    {
        "recording_id": "bigint",
        "endpoint": "string",
        "lookup_key": "string",
        "recorded_at": "timestamp",
        "latency_ms": "int",
        "http_status": "int",
        "body": "string",
    },
)

OBSERVATIONS = TableSpec(
    "staged_observations",
    {
        "session_id": "bigint",
        "input_pos": "bigint",
        "account_input": "string",
        "success": "boolean",
        "error_code": "string",
        "account_id": "string",
        "nickname": "string",
        "country": "string",
        "avatar_url": "string",
        "account_level": "int",
        "games_count": "int",
        "library_value": "decimal(14,2)",
        "inventory_value": "decimal(14,2)",
        "profile_url": "string",
        "parsed_at": "timestamp",
    },
)

IMPORTS = TableSpec(
    "snapshot_imports",
    {
        "line_no": "bigint",
        "session_id": "bigint",
        "profile_id": "bigint",
        "account_level": "bigint",
        "games_count": "bigint",
        "library_value": "decimal(16,4)",
        "inventory_value": "decimal(16,4)",
        "parsed_at": "timestamp",
        "status": "string",
        "error_message": "string",
    },
)

DELETE_REQUESTS = TableSpec(
    "delete_requests",
    {
        "request_id": "bigint",
        "session_id": "bigint",
        "profile_id": "bigint",
        "game_id": "bigint",
        "requested_at": "timestamp",
    },
)

SESSIONS = TableSpec(
    "parse_sessions",
    {
        "id": "bigint",
        "parse_time": "timestamp",
        "parse_time_display": "string",
        "timestamp_str": "string",
        "total_profiles": "bigint",
        "successful_profiles": "bigint",
        "failed_profiles": "bigint",
        "status": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    defaults={
        "total_profiles": 0,
        "successful_profiles": 0,
        "failed_profiles": 0,
        "status": "pending",
    },
    unique_keys=(("id",),),
)

PROFILES = TableSpec(
    "profiles",
    {
        "id": "bigint",
        "account_id": "string",
        "nickname": "string",
        "country": "string",
        "avatar_url": "string",
        "account_level": "int",
        "profile_url": "string",
        "first_seen": "timestamp",
        "last_updated": "timestamp",
    },
    defaults={"account_level": 0},
    unique_keys=(("id",), ("account_id",)),
)

SNAPSHOTS = TableSpec(
    "profile_snapshots",
    {
        "id": "bigint",
        "session_id": "bigint",
        "profile_id": "bigint",
        "account_level": "int",
        "games_count": "int",
        "library_value": "decimal(10,2)",
        "inventory_value": "decimal(10,2)",
        "parsed_at": "timestamp",
        "status": "string",
        "error_message": "string",
    },
    defaults={**dict.fromkeys(MEASURES, 0), "status": "success"},
    unique_keys=(("id",), ("session_id", "profile_id")),
    foreign_keys={"session_id": SESSIONS, "profile_id": PROFILES},
)

GAMES = TableSpec(
    "games",
    {
        "id": "bigint",
        "app_id": "bigint",
        "game_name": "string",
        "created_at": "timestamp",
    },
    unique_keys=(("id",), ("app_id",)),
)

OWNERSHIP = TableSpec(
    "profile_games",
    {
        "profile_id": "bigint",
        "game_id": "bigint",
        "playtime_forever": "int",
        "playtime_2weeks": "int",
        "first_seen": "timestamp",
        "last_played": "timestamp",
    },
    defaults={"playtime_forever": 0, "playtime_2weeks": 0},
    unique_keys=(("profile_id", "game_id"),),
    foreign_keys={"profile_id": PROFILES, "game_id": GAMES},
)

FAILURES = TableSpec(
    "failed_inputs",
    {
        "session_id": "bigint",
        "input_pos": "bigint",
        "account_input": "string",
        "error_code": "string",
    },
    foreign_keys={"session_id": SESSIONS},
)

# Each session populates CORE_TABLES; a complete store contains all STORED_TABLES.
CORE_TABLES = (SESSIONS, PROFILES, SNAPSHOTS)
STORED_TABLES = (*CORE_TABLES, GAMES, OWNERSHIP)
