"""Fetch platform API responses for account lists."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions import accounts
from playledger.operators.decoding import resolve_accounts
from playledger.operators.runs import collect_session_ids
from playledger.schemas import ENDPOINTS, INPUT_KEY, RESPONSES
from playledger.scratch import materialize
from playledger.sources.json_lines import LandingZone

ACCOUNT_ENDPOINTS = [endpoint for endpoint in ENDPOINTS if endpoint != "vanity"]


class PlatformClient(Protocol):
    """Interface implemented by the live `Platform` and by `RecordedPlatform`."""

    def call(self, calls: DataFrame) -> DataFrame:
        """Execute `calls` and return one row per attempt.

        `calls` has the columns `session_id`, the session's `parse_time`, `subject` and `endpoint`.
        """


def fetch_responses(inputs: DataFrame, platform: PlatformClient) -> DataFrame:
    """Return all API attempts for each input: its vanity lookup, then four calls per account.

    Inputs that do not resolve to an account get no further calls.
    """
    vanity_name = accounts.vanity_name(accounts.link_token(F.col("account_input")))
    vanity_names = (
        inputs.select(*INPUT_KEY, vanity_name.alias("subject")).dropna().distinct()
    )
    start_times = materialize(
        inputs.groupBy("session_id").agg(F.min("parse_time").alias("parse_time"))
    )
    lookups = _fetch_endpoints(platform, start_times, vanity_names, ["vanity"])
    resolved = resolve_accounts(inputs, lookups).withColumnRenamed(
        "account_id", "subject"
    )
    account_ids = materialize(resolved.select(*INPUT_KEY, "subject").dropna())
    return lookups.unionByName(
        _fetch_endpoints(platform, start_times, account_ids, ACCOUNT_ENDPOINTS)
    )


def fetch_and_land(
    inputs: DataFrame, platform: PlatformClient, landing: LandingZone
) -> None:
    """Write fetched responses to the landing zone as gzipped JSON Lines, then write the inputs.

    A landed input list signals to loaders that its session is complete; a session loaded before
    its responses would be stored as placeholders. Sessions that have already landed are rejected,
    because entries from the two lists would be treated as duplicates.
    """
    landed_ids = landing.listed_runs().intersection(collect_session_ids(inputs))
    if landed_ids:
        raise FileExistsError(
            f"runs {sorted(landed_ids)} have landed in {landing.location} already"
        )
    landing.land_answers(fetch_responses(inputs, platform), compression="gzip")
    landing.land_lists(inputs)


def _fetch_endpoints(
    platform: PlatformClient,
    start_times: DataFrame,
    inputs: DataFrame,
    endpoints: list[str],
) -> DataFrame:
    """Call `endpoints` once per session and `subject`, and join the responses back to `inputs`."""
    subjects = inputs.select("session_id", "subject").distinct()
    calls = subjects.join(start_times, "session_id").withColumn(
        "endpoint", F.explode(F.lit(endpoints))
    )
    # Force a sort-merge join: both sides grow with the input, and compress so well that Spark
    # would otherwise broadcast large ones.
    responses = materialize(platform.call(calls)).hint("merge")
    return RESPONSES.conform(inputs.join(responses, subjects.columns))
