"""Replay recorded platform responses for offline runs and backfills."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.ordering import get_top_n_per_group
from playledger.sources.platform import TIMEOUTS

_RECORDING_KEY = ["endpoint", "subject"]


@dataclass(frozen=True)
class RecordedPlatform:
    """Serves requests from the `platform_recordings` table using an as-of join.

    Each request matches the latest recording for its endpoint and subject at or before the start of
    its run, with ties broken by highest id. If there is no match, or the recorded latency exceeds
    the endpoint's timeout, the status and body are null.
    """

    recordings: DataFrame

    def call(self, requests: DataFrame) -> DataFrame:
        """Return one attempt per (`session_id`, `subject`, `endpoint`), as of its `parse_time`."""
        run_starts, endpoints = requests.agg(
            F.sort_array(F.collect_set(F.unix_micros("parse_time"))),
            F.collect_set("endpoint"),
        ).first()
        recordings = self.recordings.withColumnRenamed("lookup_key", "subject")
        recordings = recordings.filter(F.col("endpoint").isin(endpoints))
        responses = recordings.select(
            "recording_id", "latency_ms", "http_status", "body"
        )
        responses = get_top_n_per_group(responses, ["recording_id"], ["latency_ms"], 1)
        timeouts = F.map_from_arrays(
            F.lit(list(TIMEOUTS)), F.lit(list(TIMEOUTS.values()))
        )
        timeout_ms = timeouts[F.col("endpoint")] * 1000
        latency_ms = F.greatest("latency_ms", F.lit(0))
        within_timeout = latency_ms <= timeout_ms
        elapsed_ms = F.least(latency_ms, timeout_ms).cast("bigint")
        return (
            _join_recordings_as_of(requests, recordings, run_starts)
            .join(responses, "recording_id", "left")
            .select(
                "session_id",
                *_RECORDING_KEY,
                F.when(within_timeout, F.col("http_status")).alias("http_status"),
                F.when(within_timeout, F.col("body")).alias("body"),
                F.timestamp_micros(
                    F.unix_micros("parse_time") + 1000 * elapsed_ms
                ).alias("fetched_at"),
            )
        )


def _join_recordings_as_of(
    requests: DataFrame, recordings: DataFrame, run_starts: list[int]
) -> DataFrame:
    """Add to each request the latest `recording_id` as of its `parse_time`, if any.

    Recordings are pre-aggregated to the latest one at or before each of the sorted `run_starts`, so
    a subject's window size is bounded by the number of runs rather than the number of recordings.
    """
    latest_recordings = (
        recordings.withColumn(
            "parse_time", _next_run_start(F.unix_micros("recorded_at"), run_starts)
        )
        .groupBy(*_RECORDING_KEY, "parse_time")
        .agg(
            F.max(F.struct("recorded_at", "recording_id"))["recording_id"].alias(
                "recording_id"
            )
        )
    )
    as_of_window = Window.partitionBy(*_RECORDING_KEY).orderBy(
        F.asc_nulls_last("parse_time")
    )
    return (
        latest_recordings.unionByName(requests, allowMissingColumns=True)
        .withColumn(
            "recording_id", F.last("recording_id", ignorenulls=True).over(as_of_window)
        )
        .filter(F.col("session_id").isNotNull())
    )


def _next_run_start(micros: Column, run_starts: list[int]) -> Column:
    later_starts = F.filter(
        F.lit(run_starts).cast("array<bigint>"), lambda start: start >= micros
    )
    return F.timestamp_micros(F.get(later_starts, 0))
