"""How well the collection works: faulty list entries and the platform's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.json_values import parse_bodies
from playledger.schemas import CALL_KEY

_RESPONSE_OUTCOMES = ["good", "no_answer", "rate_limited", "http_error", "bad_body"]


def find_duplicate_accounts(resolved: DataFrame) -> DataFrame:
    """The accounts that a run lists at several positions, under whichever spellings."""
    return (
        resolved.filter(F.col("account_id").isNotNull())
        .groupBy("session_id", "account_id")
        .agg(
            F.count("*").alias("positions"),
            F.count_distinct("account_input").alias("spellings"),
            F.min("input_pos").alias("first_pos"),
            F.max("input_pos").alias("last_pos"),
        )
        .filter(F.col("positions") > 1)
    )


def find_failing_inputs(observations: DataFrame, min_streak: int = 2) -> DataFrame:
    """The list entries that had no success in at least their last `min_streak` runs.

    Each entry is first reduced to one row per run, which bounds the window that follows.
    """
    entry = F.coalesce("account_input", F.lit("")).alias("account_input")
    per_run = observations.groupBy(entry, "session_id").agg(
        F.bool_or("success").alias("succeeded"),
        F.max("parsed_at").alias("ended"),
        F.max_by("error_code", "input_pos").alias("error_code"),
    )
    newest_first = Window.partitionBy("account_input").orderBy(
        F.desc("ended"), F.desc("session_id")
    )
    runs_since_success = F.min(F.when(F.col("succeeded"), F.col("later_runs")))
    return (
        per_run.withColumn("later_runs", F.row_number().over(newest_first) - 1)
        .groupBy("account_input")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(~F.col("succeeded")).alias("failed_sessions"),
            F.coalesce(runs_since_success, F.count("*")).alias("streak"),
            F.min_by("error_code", "later_runs").alias("last_error"),
        )
        .filter(F.col("streak") >= min_streak)
    )


def get_last_attempts(responses: DataFrame) -> DataFrame:
    """Per call, how often it was attempted, and the time, status and size of the last answer."""
    outcome = ["http_status", "body_bytes"]
    return (
        responses.withColumn("body_bytes", F.octet_length("body").cast("bigint"))
        .select(*CALL_KEY, "fetched_at", *outcome)
        .distinct()
        .groupBy(*CALL_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("fetched_at"),
            *(F.max_by(name, "fetched_at").alias(name) for name in outcome),
        )
    )


def compute_endpoint_health(responses: DataFrame) -> DataFrame:
    """Per run and endpoint, how the calls ended and how many of the good ones needed a retry."""
    parsed, body = parse_bodies(responses)
    # Verdicts travel as numbers, which keeps every aggregate a hash aggregate.
    code = {verdict: number for number, verdict in enumerate(_RESPONSE_OUTCOMES)}
    status = F.col("http_status")
    verdict = (
        F.when(status.isNull(), code["no_answer"])
        .when(status == 429, code["rate_limited"])
        .when(status != 200, code["http_error"])
        .when(~body.is_object(), code["bad_body"])
        .otherwise(code["good"])
    )
    calls = (
        parsed.select(*CALL_KEY, "fetched_at", verdict.alias("verdict"))
        .distinct()
        .groupBy(*CALL_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("verdict", "fetched_at").alias("verdict"),
            F.bool_or(F.col("verdict") != code["good"]).alias("troubled"),
        )
    )
    ended = {name: F.col("verdict") == number for name, number in code.items()}
    return calls.groupBy("session_id", "endpoint").agg(
        F.count("*").alias("calls"),
        F.sum("attempts").alias("attempts"),
        *(F.count_if(condition).alias(name) for name, condition in ended.items()),
        F.count_if(ended["good"] & F.col("troubled")).alias("recovered"),
    )
