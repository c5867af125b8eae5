"""Detect inputs whose API calls never completed by matching the input and response streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.times import MICROS_PER_HOUR, micros_between
from playledger.operators.runs import session_filter, collect_session_ids
from playledger.schemas import CALL_KEY, INPUT_KEY
from playledger.sources.folders import create_empty_df
from playledger.sources.versions import VersionedTable
from playledger.streaming.batches import Journal, catch_up

EXPECTED_ENDPOINTS = ["games", "inventory", "level", "player"]
# A response only counts if it was fetched within this many hours after the start of its run.
DEADLINE_HOURS = 48

_DEADLINE_MICROS = DEADLINE_HOURS * MICROS_PER_HOUR


def track_incomplete_inputs(
    inputs: DataFrame, responses: DataFrame, state_dir: str
) -> DataFrame:
    """Process new rows from both streams and return the inputs that are still missing a response.

    A stream-stream outer join would need a watermark and would never emit the last run. Instead,
    both streams are appended to one journal, and each micro-batch re-evaluates the affected inputs.
    """
    spark = inputs.sparkSession
    journal = Journal(spark, state_dir)
    incomplete_table = VersionedTable(spark, f"{state_dir}/incomplete", key=INPUT_KEY)
    is_completed = F.col("http_status").isNotNull() & F.col("endpoint").isin(
        EXPECTED_ENDPOINTS
    )
    completed_calls = responses.filter(is_completed).select(*CALL_KEY, "fetched_at")
    events = inputs.unionByName(completed_calls, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = journal.append(batch_df, batch_id)
        affected_keys = new_events.select(INPUT_KEY).distinct()
        prior_events = journal.before(batch_id, new_events.schema).filter(
            session_filter(collect_session_ids(new_events))
        )
        incomplete_inputs = _find_incomplete_inputs(
            new_events.unionByName(prior_events.join(affected_keys, INPUT_KEY, "semi"))
        )
        stale_rows = incomplete_table.read(
            incomplete_inputs.schema, before=batch_id
        ).join(affected_keys, INPUT_KEY, "semi")
        incomplete_table.update(incomplete_inputs, gone=stale_rows, version=batch_id)

    catch_up(events, state_dir, process_batch)
    return incomplete_table.read(
        _find_incomplete_inputs(create_empty_df(spark, events.schema)).schema
    )


def _find_incomplete_inputs(events: DataFrame) -> DataFrame:
    """Return the inputs in `events` that lack an on-time response, with their `missing` endpoints.

    Within a time bucket no longer than the deadline, if any attempt is on time then the first or
    the last one is. Each call is therefore pre-aggregated to those two per bucket before the join.
    """
    is_response = F.col("endpoint").isNotNull()
    inputs = (
        events.filter(~is_response)
        .drop("endpoint", "fetched_at")
        .dropDuplicates(INPUT_KEY)
    )
    attempt_bounds = (
        events.filter(is_response)
        .groupBy(*CALL_KEY, F.floor(F.unix_micros("fetched_at") / _DEADLINE_MICROS))
        .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    )

    def is_on_time(timestamp_col: str) -> Column:
        return micros_between("parse_time", timestamp_col).between(0, _DEADLINE_MICROS)

    def endpoint_if_missing(endpoint: str) -> Column:
        is_on_time_response = (F.col("endpoint") == endpoint) & (
            is_on_time("first") | is_on_time("last")
        )
        return F.when(F.count_if(is_on_time_response) == 0, endpoint)

    return (
        inputs.join(attempt_bounds, INPUT_KEY, "left")
        .groupBy(*INPUT_KEY, "account_input")
        .agg(
            F.concat_ws(",", *map(endpoint_if_missing, EXPECTED_ENDPOINTS)).alias(
                "missing"
            )
        )
        .filter(F.col("missing") != "")
    )
