"""Spark SQL interface to a store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.summaries import session_summary
from playledger.schemas import SESSIONS, STORED_TABLES
from playledger.sources.store import Store

SUMMARY_VIEW = "session_summary"


class SqlStore:
    """Exposes an existing store's five tables and the `session_summary` view to Spark SQL.

    They are registered as temporary views in the Spark session. `sql` refreshes the views before
    every statement, so it sees all committed writes, including those from other processes.
    The store is never modified, and missing tables are treated as empty.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._store = Store(spark, location)
        if not self._store.has(SESSIONS):
            raise FileNotFoundError(f"no store in {location}")
        self._offer_views()

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run `query` against the store's current data, binding `parameters` to `:name` markers."""
        self._offer_views()
        return self._store.spark.sql(query, dict(parameters or {}))

    def _offer_views(self) -> None:
        views = {table.name: self._store.read_if_any(table) for table in STORED_TABLES}
        sessions, profiles, snapshots, *_ = views.values()
        views[SUMMARY_VIEW] = session_summary(sessions, snapshots, profiles)
        for name, df in views.items():
            df.createOrReplaceTempView(name)
