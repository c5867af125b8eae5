"""Builders for small test tables. All accounts, names and responses in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playledger import schemas
from playledger.schemas import TableSpec

SOURCE_TABLES = (
    schemas.INPUTS,
    schemas.RESPONSES,
    schemas.RECORDINGS,
    schemas.OBSERVATIONS,
    schemas.IMPORTS,
    schemas.DELETE_REQUESTS,
    *schemas.STORED_TABLES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(16,4)": pa.decimal128(16, 4),
}


def day(number: int, seconds: float = 0) -> datetime:
    """Return 10:00 UTC on the given day of 2024, offset by `seconds`."""
    start = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)
    return start + timedelta(days=number - 1, seconds=seconds)


def account(number: int) -> str:
    """Return a 17-digit account id."""
    return str(10**16 + number)


def to_arrow_table(table: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of `table`. Omitted columns are null."""
    rows = list(rows)
    assert all(set(row) <= set(table.columns) for row in rows)

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {
            name: build_column(name, data_type)
            for name, data_type in table.columns.items()
        }
    )


def make_df(
    spark: SparkSession, table: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of `table`."""
    return spark.createDataFrame(to_arrow_table(table, rows))


def append_parquet_files(
    tables_dir: Path, tables: Mapping[TableSpec, Iterable[Mapping]]
) -> str:
    """Append one Parquet file to each given table in `tables_dir` and return the directory path."""
    for table, rows in tables.items():
        path = tables_dir / f"{table.name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table, rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(tables_dir)


def make_ownership_rows(games_by_profile: Mapping[int, Iterable[int]]) -> list[dict]:
    """Build one ownership row per (profile, game) pair."""
    return [
        {"profile_id": profile_id, "game_id": game_id}
        for profile_id, game_ids in games_by_profile.items()
        for game_id in game_ids
    ]


def make_landed_run(
    session_id: int, *entries: tuple | None, start: datetime | None = None
) -> dict:
    """Build the input and response rows of a run, which starts at `day(session_id)` by default.

    Each entry is (account number, nickname, country, level, game count, asset count), or None for
    an input that fails. Responses for the entry at position n are fetched n seconds into the run.
    """
    start = start or day(session_id)
    inputs, responses = [], []
    for position, entry in enumerate(entries, start=1):
        key = {"session_id": session_id, "input_pos": position}
        inputs.append(
            {**key, "parse_time": start, "account_input": entry and account(entry[0])}
        )
        if entry is None:
            continue
        _, nickname, country, level, game_count, asset_count = entry
        player = {"personaname": nickname, "loccountrycode": country}
        bodies = {
            "player": {"response": {"players": [player]}},
            "level": {"response": {"player_level": level}},
            "games": {
                "response": {
                    "game_count": game_count,
                    "games": [{"appid": 1}] * game_count,
                }
            },
            "inventory": {"assets": [{}] * asset_count},
        }
        base_response = {
            **key,
            "http_status": 200,
            "fetched_at": start + timedelta(seconds=position),
        }
        responses += [
            {**base_response, "endpoint": endpoint, "body": json.dumps(body)}
            for endpoint, body in bodies.items()
        ]
    return {schemas.INPUTS: inputs, schemas.RESPONSES: responses}
