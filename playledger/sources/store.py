"""Table storage: a read-only `TableReader` and a writable `Store`."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger import schemas
from playledger.functions.measures import total_value
from playledger.functions.times import utc_date
from playledger.schemas import (
    FAILURES,
    GAMES,
    PROFILES,
    SESSIONS,
    SNAPSHOTS,
    STORED_TABLES,
    TableSpec,
)
from playledger.session import run_concurrently
from playledger.sources import folders
from playledger.sources.json_lines import LandingZone
from playledger.sources.reports import get_report_folders
from playledger.sources.versions import SessionFolders, VersionedTable

# These tables grow with every run, so they are partitioned and replaced by session.
_SESSION_PARTITIONED_TABLES = (SNAPSHOTS, FAILURES)
# The store allocates the ids of these tables; session ids are supplied by the run.
_SURROGATE_KEY_TABLES = (PROFILES, SNAPSHOTS, GAMES)


def _table_property(table: TableSpec) -> property:
    return property(
        lambda self: self.read(table), doc=f"The current rows of `{table.name}`."
    )


class TableReader:
    """Reads tables from a directory with any mix of `Store`, `LandingZone` and `<table>.parquet`."""

    inputs = _table_property(schemas.INPUTS)
    responses = _table_property(schemas.RESPONSES)
    recordings = _table_property(schemas.RECORDINGS)
    observations = _table_property(schemas.OBSERVATIONS)
    imports = _table_property(schemas.IMPORTS)
    delete_requests = _table_property(schemas.DELETE_REQUESTS)
    sessions = _table_property(schemas.SESSIONS)
    profiles = _table_property(schemas.PROFILES)
    snapshots = _table_property(schemas.SNAPSHOTS)
    games = _table_property(schemas.GAMES)
    ownership = _table_property(schemas.OWNERSHIP)

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def has(self, table: TableSpec) -> bool:
        """Return whether the table exists in this directory."""
        return bool(self._keeper(table)) or folders.exists(
            self.spark, self._plain_path(table)
        )

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table with its declared schema."""
        if backend := self._keeper(table):
            df = backend.read(table)
        else:
            df = self.spark.read.schema(table.ddl).parquet(self._plain_path(table))
        return df.selectExpr(*table.columns)

    def read_if_any(self, table: TableSpec) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.read(table)
            if self.has(table)
            else folders.create_empty_df(self.spark, table.ddl)
        )

    def answers(self, *endpoints: str) -> DataFrame:
        """Return the responses for the given endpoints, with partition pruning in a landing zone."""
        landing_zone = LandingZone(self.spark, self.location)
        df = (
            landing_zone.answers(*endpoints)
            if landing_zone.has(schemas.RESPONSES)
            else self.responses
        )
        return df.filter(F.col("endpoint").isin(*endpoints))

    def stream(self, table: TableSpec) -> DataFrame:
        """Read landed files or `<table>.parquet` as a stream. Files must never be rewritten."""
        landing_zone = LandingZone(self.spark, self.location)
        if landing_zone.has(table):
            return landing_zone.stream(table)
        path = self._plain_path(table)
        if not folders.is_folder(self.spark, path):
            # The streaming file source accepts a single file only as a glob pattern.
            path = f"{self.location}/{{{table.name}.parquet}}"
        reader = self.spark.readStream.schema(table.ddl).options(
            **folders.STREAM_OPTIONS
        )
        return reader.parquet(path)

    def highest_id(self, table: TableSpec) -> int:
        """Return the table's highest allocated or referenced id, or 0 if there is none.

        Orphaned foreign keys are included so that they never match a new parent row. Once a store
        has allocated ids, its high-water mark is used instead of a scan.
        """
        id_markers = folders.list_child_names(self.spark, self._marks_path(table))
        if id_markers:
            return max(map(int, id_markers))
        ids = self.read_if_any(table).select("id")
        for child in STORED_TABLES:
            for column, parent in child.foreign_keys.items():
                if parent is table and self.has(child):
                    ids = ids.union(self.read(child).select(column))
        return ids.agg(F.greatest(F.max("id"), F.lit(0))).first()[0]

    def _keeper(self, table: TableSpec) -> LandingZone | Store | None:
        backends = LandingZone(self.spark, self.location), Store(
            self.spark, self.location
        )
        return next((backend for backend in backends if backend.has(table)), None)

    def _plain_path(self, table: TableSpec) -> str:
        return f"{self.location}/{table.name}.parquet"

    def _marks_path(self, table: TableSpec) -> str:
        return f"{self.location}/_highest_ids/{table.name}"


class Store(TableReader):
    """Writable table storage that supports one writer at a time.

    Snapshots and failed inputs are partitioned by session, and a write replaces only the sessions
    it contains. All other tables are replaced in full or upserted. Writes add the derived columns
    `parse_date` to sessions and `total_value` to snapshots.
    """

    def has(self, table: TableSpec) -> bool:
        if table in _SESSION_PARTITIONED_TABLES:
            return bool(self.session_folders(table).writes())
        return table in STORED_TABLES and any(self._versioned(table).versions())

    def read(
        self,
        table: TableSpec,
        *extra_columns: str,
        sessions: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the table with its declared schema, including derived columns.

        `extra_columns` declares additional stored columns as DDL, such as `"action string"`. For a
        session-partitioned table, `sessions` selects partitions without listing the others' files.
        """
        if not self.has(table):
            raise FileNotFoundError(f"no table {table.name} in {self.location}")
        schema = _add_derived_columns(
            table,
            folders.create_empty_df(self.spark, ", ".join([table.ddl, *extra_columns])),
        ).schema
        if table not in _SESSION_PARTITIONED_TABLES:
            return self._versioned(table).read(schema)
        partitions = self.session_folders(table)
        paths = partitions.current()
        session_ids = paths.keys() if sessions is None else paths.keys() & sessions
        return partitions.scan(
            (paths[session_id] for session_id in session_ids), schema
        )

    def write(
        self,
        table: TableSpec,
        df: DataFrame,
        *extra_columns: str,
        sessions: Iterable[int] = (),
    ) -> None:
        """Replace the table, or the session partitions in `df`, keeping `extra_columns`.

        For a session-partitioned table, any `sessions` absent from `df` are cleared.
        """
        output_df = _add_derived_columns(table, table.conform(df, *extra_columns))
        if table in _SESSION_PARTITIONED_TABLES:
            self.session_folders(table).replace(
                folders.partitioned_session_writer(output_df).parquet, sessions
            )
        else:
            self._versioned(table).write(output_df)

    def update(self, table: TableSpec, df: DataFrame) -> None:
        """Upsert the new and changed rows in `df` into a table that is not session-partitioned."""
        self._versioned(table).update(_add_derived_columns(table, table.conform(df)))

    def reserve_ids(
        self, table: TableSpec, count: int, source: TableReader | None = None
    ) -> int:
        """Permanently reserve `count` consecutive ids for the table and return the first.

        They are higher than all ids in this store or, if its rows come from there, in `source`. As
        with a database sequence, a failed job leaves a gap and a deleted row's id is never reused.
        """
        id_markers = folders.list_child_names(self.spark, self._marks_path(table))
        source = source or TableReader(self.spark, self.location)
        max_id = max([source.highest_id(table), *map(int, id_markers)])
        folders.touch(self.spark, f"{self._marks_path(table)}/{max_id + count}")
        return max_id + 1

    def create_missing(self, tables: Sequence[TableSpec]) -> None:
        """Create missing tables from `<table>.parquet` in this directory, or else as empty tables."""
        reader = TableReader(self.spark, self.location)
        self.copy_missing(reader, [table for table in tables if reader.has(table)])
        for table in tables:
            if not self.has(table):
                self.write(table, folders.create_empty_df(self.spark, table.ddl))

    def copy_missing(
        self,
        source: TableReader,
        tables: Sequence[TableSpec],
        row_filter: Callable[[TableSpec, DataFrame], DataFrame] = lambda table, df: df,
    ) -> None:
        """Copy missing tables from `source` and continue their id sequences.

        `row_filter` selects which rows of each table to copy.
        """
        missing_tables = [table for table in tables if not self.has(table)]
        write_tasks = [
            partial(self.write, table, row_filter(table, source.read(table)))
            for table in missing_tables
        ]
        id_tasks = [
            partial(self.reserve_ids, t, 0, source)
            for t in missing_tables
            if t in _SURROGATE_KEY_TABLES
        ]
        run_concurrently(self.spark, *write_tasks, *id_tasks)

    @property
    def failed_inputs(self) -> DataFrame:
        """The inputs that failed in the latest load of each run."""
        return self.read_if_any(FAILURES)

    def note_deleted(self, session_id: int) -> None:
        """Write a tombstone for a deleted run so that its landed files are not ingested again."""
        folders.touch(self.spark, f"{self.location}/_deleted_sessions/{session_id}")

    def deleted_sessions(self) -> set[int]:
        """Return the ids of runs tombstoned by `note_deleted`."""
        return set(
            map(
                int,
                folders.list_child_names(
                    self.spark, f"{self.location}/_deleted_sessions"
                ),
            )
        )

    def superseded_folders(self) -> list[str]:
        """List table and report directories that are no longer read. Call only with no active writer.

        They contain replaced and deleted rows, and the store's owner can safely remove them.
        """
        datasets = [
            self._versioned(table)
            for table in STORED_TABLES
            if table not in _SESSION_PARTITIONED_TABLES
        ]
        datasets += [
            *map(self.session_folders, _SESSION_PARTITIONED_TABLES),
            get_report_folders(self.spark, self.location),
        ]
        return [folder for dataset in datasets for folder in dataset.superseded()]

    def session_folders(self, table: TableSpec) -> SessionFolders:
        """Return the partitions of a session-partitioned table."""
        return SessionFolders(self.spark, self.path(table))

    def path(self, table: TableSpec) -> str:
        """Return the table's directory."""
        return f"{self.location}/{table.name}"

    def _versioned(self, table: TableSpec) -> VersionedTable:
        return VersionedTable(self.spark, self.path(table), key=table.unique_keys[0])


def _add_derived_columns(table: TableSpec, df: DataFrame) -> DataFrame:
    if table is SESSIONS:
        return df.withColumn("parse_date", utc_date("parse_time"))
    if table is SNAPSHOTS:
        return df.withColumn("total_value", total_value())
    return df
