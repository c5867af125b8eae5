"""Delete a single run in place, or apply delete requests while copying to a new store."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators import erasure
from playledger.operators.runs import collect_session_ids
from playledger.schemas import (
    FAILURES,
    PROFILES,
    SESSIONS,
    SNAPSHOTS,
    STORED_TABLES,
    TableSpec,
)
from playledger.sources.reports import copy_reports, get_report_folders
from playledger.sources.store import Store, TableReader


def delete_session(store: Store, session_id: int) -> bool:
    """Delete a run and its snapshots, failed inputs and report from a live store.

    Files of other runs are neither read nor written, and profiles are retained. Afterwards the run
    is invisible to readers and its directories are listed in `Store.superseded_folders`. Returns
    whether any data for the run existed; if not, this is a no-op. Call it again after a crash.
    """
    datasets = [store.session_folders(table) for table in (SNAPSHOTS, FAILURES)]
    datasets.append(get_report_folders(store.spark, store.location))
    datasets = [dataset for dataset in datasets if session_id in dataset.current()]
    is_target = F.col("id") == session_id
    is_registered = not store.sessions.filter(is_target).isEmpty()
    if not (datasets or is_registered):
        return False

    store.note_deleted(session_id)
    for dataset in datasets:
        dataset.replace(None, [session_id])
    if is_registered:
        store.write(SESSIONS, store.sessions.filter(~is_target))
    return True


def copy_store_with_erasure(
    store: Store, source: TableReader, parents: Collection[TableSpec]
) -> None:
    """Copy `source` to a new store, applying delete requests to `parents` and cascading to children.

    Erased rows are never written to the new store. Reports of the remaining runs omit the sections
    for erased accounts but keep their summaries, just as the runs keep their counters.
    """
    tables = [table for table in (*STORED_TABLES, FAILURES) if source.has(table)]
    if any(store.has(table) for table in tables):
        raise FileExistsError(
            f"{store.location} holds earlier tables; erase into a new location"
        )
    apply_erasure = partial(
        erasure.survivors, requests=source.delete_requests, parents=parents
    )
    store.copy_missing(source, tables, apply_erasure)

    def get_target_ids(parent: TableSpec, id_col: str) -> DataFrame:
        return erasure.targets(source.delete_requests, parent, id_col).filter(
            F.lit(parent in parents)
        )

    def get_erased_rows(parent: TableSpec) -> DataFrame:
        return source.read_if_any(parent).join(
            get_target_ids(parent, "id"), "id", "semi"
        )

    previously_deleted_ids = Store(source.spark, source.location).deleted_sessions()
    for session_id in previously_deleted_ids.union(
        collect_session_ids(get_erased_rows(SESSIONS), "id")
    ):
        store.note_deleted(session_id)
    if get_report_folders(source.spark, source.location).current():
        target_sessions_df = get_target_ids(SESSIONS, "session_id")
        copy_reports(
            source.location,
            store.location,
            target_sessions_df,
            without_accounts=get_erased_rows(PROFILES),
        )
