"""Per-endpoint failure rates over tumbling windows, for near-real-time outage detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.schemas import CALL_KEY
from playledger.sources.versions import VersionedTable
from playledger.streaming.batches import Journal, catch_up

WINDOW_DURATION = "10 minutes"
# An outage is a window of at least this many attempts, of which at least half failed.
OUTAGE_MIN_ATTEMPTS = 5


def track_endpoint_errors(responses: DataFrame, state_dir: str) -> DataFrame:
    """Merge new attempts from the `responses` stream into the window counts in `state_dir`.

    Returns the updated counts. A late attempt updates its event-time window, which can set or
    clear the outage flag.
    """
    spark = responses.sparkSession
    journal = Journal(spark, state_dir)
    windows_table = VersionedTable(
        spark, f"{state_dir}/endpoint_errors", key=["window_start", "endpoint"]
    )
    attempt_key = [*CALL_KEY, "fetched_at"]
    attempts = responses.select(*attempt_key, "http_status")
    schema = _merge_window_counts(_count_attempts_by_window(attempts)).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_attempts = journal.append(
            journal.unseen(batch_df, batch_id, attempt_key), batch_id
        )
        new_counts = _count_attempts_by_window(new_attempts)
        existing_counts = windows_table.read(schema, before=batch_id).join(
            new_counts, windows_table.key, "semi"
        )
        windows_table.update(
            _merge_window_counts(
                existing_counts.drop("outage").unionByName(new_counts)
            ),
            version=batch_id,
        )

    catch_up(attempts, state_dir, process_batch)
    return windows_table.read(schema)


def _count_attempts_by_window(attempts: DataFrame) -> DataFrame:
    status = F.col("http_status")
    windowed = attempts.withColumn(
        "window_start", F.window("fetched_at", WINDOW_DURATION)["start"]
    )
    return windowed.groupBy("window_start", "endpoint").agg(
        F.count("*").alias("attempts"),
        F.count_if(~status.eqNullSafe(200)).alias("failures"),
        F.count_if(status == 429).alias("rate_limited"),
    )


def _merge_window_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("window_start", "endpoint").agg(
        *(F.sum(name).alias(name) for name in ["attempts", "failures", "rate_limited"])
    )
    attempts = F.col("attempts")
    is_outage = (attempts >= OUTAGE_MIN_ATTEMPTS) & (2 * F.col("failures") >= attempts)
    return totals.withColumn("outage", is_outage)
