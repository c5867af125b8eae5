"""Jobs that read their tables as file streams.

Each invocation processes the files not yet processed for its `output` directory, then returns the
full result. The result is independent of arrival order, micro-batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playledger.schemas import INPUTS, OBSERVATIONS, RESPONSES
from playledger.scratch import new_scratch_path
from playledger.sources.store import TableReader
from playledger.streaming.account_state import track_accounts
from playledger.streaming.endpoint_errors import track_endpoint_errors
from playledger.streaming.incomplete_inputs import track_incomplete_inputs
from playledger.streaming.inventory_drops import track_inventory_drops
from playledger.streaming.session_summary import track_session_summary


def stream_session_summary(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Update each session's summary metrics as its snapshots arrive."""
    tables = TableReader(spark, tables_dir)
    stream_dir = _get_stream_folder(spark, output, "session_summary")
    return track_session_summary(tables, stream_dir)


def stream_account_state(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest measures and the peak value of each account."""
    observations = TableReader(spark, tables_dir).stream(OBSERVATIONS)
    return track_accounts(
        observations, _get_stream_folder(spark, output, "account_state")
    )


def stream_endpoint_errors(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Track the failure rate of each endpoint in ten-minute windows, and flag outages."""
    responses = TableReader(spark, tables_dir).stream(RESPONSES)
    return track_endpoint_errors(
        responses, _get_stream_folder(spark, output, "endpoint_errors")
    )


def stream_incomplete_inputs(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Track inputs with an API call that got no response within 48 hours of the session."""
    tables = TableReader(spark, tables_dir)
    stream_dir = _get_stream_folder(spark, output, "incomplete_inputs")
    return track_incomplete_inputs(
        tables.stream(INPUTS), tables.stream(RESPONSES), stream_dir
    )


def stream_inventory_drops(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an alert for each snapshot whose inventory value dropped by 50% or more."""
    tables = TableReader(spark, tables_dir)
    stream_dir = _get_stream_folder(spark, output, "inventory_drops")
    return track_inventory_drops(tables, stream_dir)


def _get_stream_folder(
    spark: SparkSession, output: str | None, stream_name: str
) -> str:
    """Return a per-stream subdirectory, so that multiple streams can share one `output`."""
    return f"{output or new_scratch_path(spark, 'stream')}/{stream_name}_stream"
