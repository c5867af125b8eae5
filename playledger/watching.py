"""End-to-end watch list run: open a session, call the platform, store, report and close."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger import loading
from playledger.operators import runs
from playledger.operators.decoding import build_observations
from playledger.schemas import CORE_TABLES, FAILURES, INPUTS, SNAPSHOTS
from playledger.scratch import materialize
from playledger.sources.fetching import PlatformClient, fetch_and_land
from playledger.sources.json_lines import LandingZone
from playledger.sources.store import Store


def run_watch_list(
    store: Store,
    landing: LandingZone,
    entries: DataFrame,
    start_time: datetime,
    client: PlatformClient,
    reserved_ids: Iterable[int] = (),
) -> tuple[int, DataFrame]:
    """Execute a new run over `entries`, which must have `input_pos` and `account_input` columns.

    Returns the run's session id and its observations. The id is greater than any in the store, the
    landing zone or `reserved_ids`. The run is registered as pending before its first API call; if
    it is interrupted after its inputs have landed, `load_unfinished_runs` completes it without
    refetching. An empty watch list does not register a run.
    """
    store.create_missing([*CORE_TABLES, FAILURES])
    session_id = 1 + max(
        [0, *reserved_ids, *landing.used_runs(), *_get_used_session_ids(store)]
    )
    session_entries = entries.withColumns(
        {"session_id": F.lit(session_id), "parse_time": F.lit(start_time)}
    )
    inputs = materialize(INPUTS.conform(session_entries))

    loading.register_runs(store, inputs, [session_id])
    fetch_and_land(inputs, client, landing)
    responses = landing.answers().filter(runs.session_filter([session_id]))
    observations = materialize(build_observations(inputs, responses))
    loading.store_observations(store, observations, [session_id])
    return session_id, observations


def _get_used_session_ids(store: Store) -> set[int]:
    child_table_session_ids = (
        store.session_folders(table).current() for table in (SNAPSHOTS, FAILURES)
    )
    return store.deleted_sessions().union(
        runs.collect_session_ids(store.sessions, "id"), *child_table_session_ids
    )
