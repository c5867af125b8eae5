"""Data quality jobs for input lists, API responses, incoming rows and stored tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import decoding, monitoring, quality, summaries
from playledger.schemas import (
    CORE_TABLES,
    IMPORTS,
    INPUT_KEY,
    OBSERVATIONS,
    STORED_TABLES,
    TableSpec,
)
from playledger.scratch import materialize, new_scratch_path
from playledger.session import run_concurrently
from playledger.sources.reports import get_report_folders
from playledger.sources.store import Store, TableReader
from playledger.sources.versions import publish


def validate_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the rule violations in each line of the snapshot dump before it is loaded."""
    tables = TableReader(spark, tables_dir)
    checked_rows = quality.check_imports(
        tables.imports, tables.sessions, tables.profiles
    )
    return checked_rows.select(
        "line_no", F.explode("reasons").alias("reason"), "session_id", "profile_id"
    )


def validate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the not-null, length and range violations in successful staged observations."""
    invalid_rows = quality.find_invalid_observations(
        TableReader(spark, tables_dir).observations
    )
    return invalid_rows.select(
        *INPUT_KEY, F.explode("reasons").alias("reason"), "account_id"
    )


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate snapshot keys (run and account) in the incoming rows."""
    tables = TableReader(spark, tables_dir)

    def find_duplicates(
        table: TableSpec, df: DataFrame, id_col: str, position_col: str
    ) -> DataFrame:
        duplicates = quality.find_duplicate_keys(
            df, ["session_id", id_col], position_col
        )
        with_string_ids = duplicates.withColumn(id_col, F.col(id_col).cast("string"))
        return with_string_ids.withColumnRenamed(id_col, "member").select(
            F.lit(table.name).alias("table_name"), "*"
        )

    import_duplicates = find_duplicates(
        IMPORTS, tables.imports, "profile_id", "line_no"
    )
    successes = tables.observations.filter("success")
    return import_duplicates.unionByName(
        find_duplicates(OBSERVATIONS, successes, "account_id", "input_pos")
    )


def orphan_rows(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Check the four foreign keys and return each missing parent key with its orphan row count.

    The orphan rows are written to `orphans/<table>/<column>` under `output`.
    """
    tables = TableReader(spark, tables_dir)
    output_dir = output or new_scratch_path(spark, "orphans")

    def check_foreign_key(
        child: TableSpec, column: str, parent: TableSpec
    ) -> DataFrame:
        child_rows = tables.read(child)
        missing_keys = materialize(
            quality.find_orphaned_keys(child_rows, column, tables.read(parent))
        )
        orphans = child_rows.join(
            missing_keys, F.col(column) == F.col("missing_id"), "semi"
        )
        publish(orphans, output_dir, f"orphans/{child.name}/{column}")
        label_cols = [
            F.lit(child.name).alias("child_table"),
            F.lit(column).alias("child_column"),
        ]
        return missing_keys.select(*label_cols, "*")

    checks = [
        partial(check_foreign_key, child, column, parent)
        for child in STORED_TABLES
        for column, parent in child.foreign_keys.items()
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *checks))


def check_store_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the store's column, unique key and foreign key constraint violations, with row counts.

    File storage does not enforce constraints, so run this after a restore or a manual change.
    """
    tables = TableReader(spark, tables_dir)
    tables_to_check = [
        table for table in STORED_TABLES if table in CORE_TABLES or tables.has(table)
    ]
    return quality.build_constraint_report(
        {table: tables.read(table) for table in tables_to_check}
    )


def audit_session_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each run's reported counters and status with its stored snapshots."""
    tables = TableReader(spark, tables_dir)
    return quality.audit_counters(tables.sessions, tables.snapshots)


def run_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the data stored for each run: session, snapshots, failed inputs and report."""
    tables = TableReader(spark, tables_dir)
    failed_inputs = Store(spark, tables_dir).failed_inputs
    reported_runs = get_report_folders(spark, tables.location).current()
    return summaries.build_run_inventory(
        tables.sessions, tables.snapshots, failed_inputs, reported_runs
    )


def repeated_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate accounts within a run's input list, which inflate its counters and report."""
    tables = TableReader(spark, tables_dir)
    resolved = decoding.resolve_accounts(tables.inputs, tables.answers("vanity"))
    return monitoring.find_duplicate_accounts(resolved)


def failing_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the inputs that fail repeatedly and should be fixed or removed."""
    return monitoring.find_failing_inputs(TableReader(spark, tables_dir).observations)


def endpoint_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize responses per endpoint and run to expose outages masked by placeholder values."""
    return monitoring.compute_endpoint_health(TableReader(spark, tables_dir).responses)
