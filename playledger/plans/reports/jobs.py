"""Jobs that produce session reports and exports for users and downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators import members, reporting, runs
from playledger.schemas import INPUT_KEY
from playledger.scratch import materialize, new_scratch_path
from playledger.sources.json_lines import export_by_session
from playledger.sources.reports import read_reports, write_reports
from playledger.sources.store import TableReader


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the inputs, successes and failures of each staged session, stored or not."""
    return runs.count_outcomes(_read_deduplicated_observations(spark, tables_dir))


def outcome_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each staged session's result panel: successes, then failures with their reasons."""
    return reporting.outcome_labels(_read_deduplicated_observations(spark, tables_dir))


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the summary metrics for each staged session's report."""
    return reporting.report_summary(
        _read_deduplicated_observations(spark, tables_dir)
    ).drop("first_success")


def report_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the numbered account sections for each staged session's report."""
    return reporting.report_details(_read_deduplicated_observations(spark, tables_dir))


def write_session_reports(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report for each staged session with a success, and read the entries back."""
    tables = TableReader(spark, tables_dir)
    output_dir = output or new_scratch_path(spark, "reports")
    successes = materialize(
        _read_deduplicated_observations(spark, tables_dir).filter("success")
    )
    headers = reporting.report_heads(successes, tables.sessions)
    staged_session_ids = runs.collect_session_ids(tables.observations)
    write_reports(
        headers, reporting.report_details(successes), output_dir, staged_session_ids
    )
    return read_reports(spark, output_dir)


def export_snapshots_json(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Export each session's accounts as `snapshots.jsonl`, and read the files back."""
    tables = TableReader(spark, tables_dir)
    export_df = members.session_members(tables.snapshots, tables.profiles).select(
        "session_id",
        "profile_id",
        "account_id",
        "nickname",
        "country",
        "profile_url",
        F.col("snapshot_level").alias("account_level"),
        "games_count",
        "library_value",
        "inventory_value",
        "total_value",
        "parsed_at",
        F.col("snapshot_status").alias("status"),
        "error_message",
    )
    return export_by_session(
        export_df, output or new_scratch_path(spark, "export"), "snapshots"
    )


def _read_deduplicated_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableReader(spark, tables_dir).observations.dropDuplicates(INPUT_KEY)
