"""Read source tables from a relational database via JDBC or SQLite."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from playledger.functions.times import parse_timestamp
from playledger.schemas import CORE_TABLES, TableSpec
from playledger.sources.sqlite_files import read_as_text
from playledger.sources.store import Store

SQLITE_PREFIX = "sqlite:"


@dataclass(frozen=True)
class Database:
    """A source database whose `url` (JDBC or `sqlite:<path>`) is reachable from all executors.

    `options` holds additional JDBC options, such as `user` and `password`. `renames` maps source
    column names to this package's names where they differ. Each connection uses its own
    transaction, so pause writes to the database during the read.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    renames: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def read(self, table: TableSpec) -> DataFrame:
        """Read `table` in up to `connections` parallel ranges and conform it to its schema."""
        scan = (
            self._scan_sqlite if self.url.startswith(SQLITE_PREFIX) else self._scan_jdbc
        )
        df = scan(table)
        unmapped_cols = (
            set(df.columns) - set(table.columns) - {"parse_date", "total_value"}
        )
        missing_cols = set(table.columns) - set(df.columns)
        if unmapped_cols and missing_cols:
            raise ValueError(
                f"{table.name} has {sorted(unmapped_cols)} but lacks {sorted(missing_cols)}; "
                "say with `renames` which is which"
            )
        return table.conform(df)

    def _scan_sqlite(self, table: TableSpec) -> DataFrame:
        """Read `table` from SQLite and parse its timestamp columns.

        SQLite has no timestamp type, so values must be ISO text, as its date functions produce.
        """
        df = read_as_text(
            self.spark,
            self.url.removeprefix(SQLITE_PREFIX),
            table.name,
            self.connections,
        )
        df = df.withColumnsRenamed(dict(self.renames))
        timestamp_cols = [
            name for name in df.columns if table.columns.get(name) == "timestamp"
        ]
        return df.withColumns(
            {name: parse_timestamp(df[name]) for name in timestamp_cols}
        )

    def _scan_jdbc(self, table: TableSpec) -> DataFrame:
        """Read `table` over JDBC, partitioned by key range.

        The first and last ranges are unbounded, so the bounds only balance the partitions and
        never filter out rows.
        """
        key = table.unique_keys[0][0]
        key = next(
            (source for source, target in self.renames.items() if target == key), key
        )
        bounds_query = (
            f'SELECT MIN("{key}") AS lowest, MAX("{key}") AS highest FROM {table.name}'
        )
        lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
        reader = self._reader().option("dbtable", table.name)
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn=key,
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return reader.load().withColumnsRenamed(dict(self.renames))

    def _reader(self) -> DataFrameReader:
        # Without a fetch size, some databases load an entire partition into task memory at once.
        options = {"fetchsize": "10000", **self.options, "url": self.url}
        return self.spark.read.format("jdbc").options(**options)


def copy_database(
    database: Database, store: Store, tables: Iterable[TableSpec] = CORE_TABLES
) -> None:
    """Copy tables missing from the store, one at a time to respect the `connections` limit.

    Existing tables are skipped, so an interrupted copy resumes where it stopped.
    """
    for table in tables:
        if not store.has(table):
            store.write(table, database.read(table))
