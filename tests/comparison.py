"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def data_dir(name: str) -> str:
    """Return the path of the named sample dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise LookupError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under `directory`."""
    mtimes = {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
    assert mtimes, f"nothing was written to {directory}"
    return mtimes


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in `tables_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(tables_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = _collect_as_arrow(df)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values), key=lambda row: [(value is None, value) for value in row]
    )


def assert_matches_sql(df: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    """Assert that `df` has the query's columns, types and rows, within floating-point tolerance."""
    actual = _collect_as_arrow(df)
    expected = connect_duckdb(tables_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _collect_as_arrow(df: DataFrame | pa.Table) -> pa.Table:
    return df if isinstance(df, pa.Table) else df.toArrow()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).replace("Etc/", "")) for field in table.schema]


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return value == wanted
