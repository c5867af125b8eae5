"""Stream snapshots from a store or from an append-only directory.

A store replaces all snapshots of a run when the run is reloaded or deleted. The stream reads the
store's write log, so each micro-batch adds new rows and retracts the earlier rows of the same runs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.runs import session_filter, create_session_ids_df
from playledger.schemas import SNAPSHOTS
from playledger.sources import folders
from playledger.sources.store import Store, TableReader
from playledger.sources.versions import VersionedTable
from playledger.streaming.batches import Journal, catch_up


class SnapshotBatch(NamedTuple):
    """A micro-batch's new (`fresh`), retracted (`withdrawn`) and unchanged (`standing`) rows."""

    batch_id: int
    fresh: DataFrame
    withdrawn: DataFrame
    standing: DataFrame


def process_snapshot_batches(
    tables: TableReader,
    state_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    process_batch: Callable[[SnapshotBatch], None],
) -> None:
    """Call `process_batch` via `catch_up` on each snapshot batch not yet processed in `state_dir`.

    `transform` selects the relevant rows and columns. Its output must include `session_id`.
    """
    spark = tables.spark
    store = Store(tables.spark, tables.location)
    journal = Journal(spark, state_dir)
    snapshot_folders = store.session_folders(SNAPSHOTS)
    loads_table = VersionedTable(spark, f"{state_dir}/loads")
    schema = folders.create_empty_df(spark, SNAPSHOTS.ddl).schema

    def process_appended_rows(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = journal.append(transform(batch_df), batch_id)
        process_batch(
            SnapshotBatch(
                batch_id,
                new_rows,
                new_rows.limit(0),
                journal.before(batch_id, new_rows.schema),
            )
        )

    def process_log_entries(log_entries: DataFrame, batch_id: int) -> None:
        changed_sessions = snapshot_folders.changed_by(
            row.value for row in log_entries.collect()
        )
        is_replaced = session_filter(changed_sessions)
        batch_col = F.lit(batch_id).cast("bigint").alias("batch")
        snapshots = transform(
            snapshot_folders.scan(filter(None, changed_sessions.values()), schema)
        )
        new_rows = journal.append(snapshots.select("*", batch_col), batch_id)

        # The loads table maps each run to the batch that loaded its current snapshots.
        new_loads = create_session_ids_df(spark, changed_sessions).select(
            "*", batch_col
        )
        prior_loads = loads_table.read(new_loads.schema, before=batch_id)
        loads_table.write(
            prior_loads.filter(~is_replaced).unionByName(new_loads), version=batch_id
        )
        prior_rows = journal.before(batch_id, new_rows.schema).join(
            prior_loads, prior_loads.columns, "semi"
        )
        batch_dfs = (
            new_rows,
            prior_rows.filter(is_replaced),
            prior_rows.filter(~is_replaced),
        )
        process_batch(
            SnapshotBatch(batch_id, *(df.select(snapshots.columns) for df in batch_dfs))
        )

    if store.has(SNAPSHOTS):
        log_stream = spark.readStream.options(**folders.STREAM_OPTIONS).text(
            snapshot_folders.log
        )
        catch_up(log_stream, state_dir, process_log_entries)
    else:
        catch_up(tables.stream(SNAPSHOTS), state_dir, process_appended_rows)
