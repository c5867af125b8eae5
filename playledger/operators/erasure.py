"""Cascading deletes, implemented as anti joins on foreign keys."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.schemas import GAMES, PROFILES, SESSIONS, TableSpec

# Maps each table to the delete request column that holds its ids.
TARGET_COLUMNS = {SESSIONS: "session_id", PROFILES: "profile_id", GAMES: "game_id"}


def targets(requests: DataFrame, parent: TableSpec, output_col: str) -> DataFrame:
    """Return the distinct `parent` ids requested for deletion, as `output_col`."""
    requested_ids = requests.select(F.col(TARGET_COLUMNS[parent]).alias(output_col))
    return requested_ids.filter(F.col(output_col).isNotNull()).distinct()


def survivors(
    table: TableSpec,
    rows: DataFrame,
    requests: DataFrame,
    parents: Collection[TableSpec],
) -> DataFrame:
    """Return the rows of `table` that remain after cascading the requested deletes on `parents`.

    Child rows are matched against the requests, so they are removed even if their parent row has
    already been deleted.
    """
    for column, parent in _foreign_keys_to(table, parents).items():
        rows = rows.join(targets(requests, parent, column), column, "anti")
    return table.conform(rows)


def _foreign_keys_to(
    table: TableSpec, parents: Collection[TableSpec]
) -> dict[str, TableSpec]:
    references = {"id": table, **table.foreign_keys}
    return {
        column: parent for column, parent in references.items() if parent in parents
    }
