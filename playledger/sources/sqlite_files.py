"""Read tables from an SQLite file on shared storage. Spark bundles no SQLite JDBC support."""

from __future__ import annotations

import sqlite3
import sys
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BATCH = 10_000


def read_as_text(
    spark: SparkSession, path: str, table: str, connections: int
) -> DataFrame:
    """Read the table in parallel over read-only connections, partitioned by rowid range.

    All values are cast to strings, since an SQLite column may contain mixed types.
    """
    if connections < 1:
        raise ValueError("connections must be at least 1")
    db_uri = f"{Path(path).absolute().as_uri()}?mode=ro"
    with closing(sqlite3.connect(db_uri, uri=True)) as conn:
        columns = conn.execute(f"SELECT * FROM {table} LIMIT 0").description
        # Query MIN and MAX separately: each is one lookup, but together they force a full scan.
        min_rowid, max_rowid = (
            conn.execute(f"SELECT {agg_func}(rowid) FROM {table}").fetchone()[0] or 0
            for agg_func in ("MIN", "MAX")
        )
    column_names = [column[0] for column in columns]
    rowid_span = max_rowid - min_rowid + 1
    bounds = sorted(
        {min_rowid + rowid_span * i // connections for i in range(connections + 1)}
    )
    select_list = ", ".join(
        'CAST("{}" AS TEXT)'.format(name.replace('"', '""')) for name in column_names
    )
    queries = [
        f"SELECT {select_list} FROM {table} WHERE rowid BETWEEN {start} AND {end - 1}"
        for start, end in pairwise(bounds)
    ]
    schema = pa.schema([(name, pa.string()) for name in column_names])
    ranges = spark.range(len(queries), numPartitions=len(queries))
    return ranges.mapInArrow(
        partial(_fetch_batches, db_uri, queries, schema), from_arrow_schema(schema)
    )


def _fetch_batches(
    address: str,
    queries: Sequence[str],
    schema: pa.Schema,
    ranges: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(sqlite3.connect(address, uri=True)) as conn:
        for batch in ranges:
            for query_index in batch["id"].to_pylist():
                cursor = conn.execute(queries[query_index])
                while rows := cursor.fetchmany(ROWS_PER_BATCH):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
