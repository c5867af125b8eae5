"""Alerts for inventories that lose at least half their value between consecutive readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.ordering import (
    BUCKET_COL,
    get_latest_rows,
    bucket_by_range,
    with_preceding_aggregates,
)
from playledger.schemas import SNAPSHOTS
from playledger.scratch import materialize
from playledger.sources.folders import create_empty_df
from playledger.sources.store import TableReader
from playledger.sources.versions import VersionedTable
from playledger.streaming.snapshot_feed import SnapshotBatch, process_snapshot_batches

_ORDER_COLUMNS = ["parsed_at", "snapshot_id"]
# Maps each alert column to its source column in the previous reading.
_PREVIOUS_COLUMNS = {
    "previous_snapshot_id": "snapshot_id",
    "previous_value": "inventory_value",
}


def track_inventory_drops(tables: TableReader, state_dir: str) -> DataFrame:
    """Update the alerts in `state_dir` from the snapshots in `tables` and return them.

    In-order snapshots only need their profile's latest reading for comparison. A late, replaced or
    deleted snapshot can raise or retract an alert, so alerts are recomputed from the journal for
    the affected profiles only.
    """
    spark = tables.spark
    alerts_table = VersionedTable(
        spark, f"{state_dir}/inventory_drops", key=["snapshot_id"]
    )
    latest_readings_table = VersionedTable(
        spark, f"{state_dir}/newest_readings", key=["profile_id"]
    )
    previous_cols = {name: F.col(source) for name, source in _PREVIOUS_COLUMNS.items()}
    schema = (
        inventory_readings(create_empty_df(spark, SNAPSHOTS.ddl))
        .withColumns(previous_cols)
        .schema
    )

    def process_batch(batch: SnapshotBatch) -> None:
        batch_id, new_rows, retracted_rows, unchanged_rows = batch
        prior_state = latest_readings_table.read(new_rows.schema, before=batch_id)
        prior_latest = prior_state.join(new_rows, "profile_id", "semi")
        profiles_to_recompute = _find_profiles_with_late_data(
            new_rows, prior_latest
        ).union(retracted_rows.select("profile_id"))
        readings = new_rows
        if batch_id:
            profiles_to_recompute = materialize(profiles_to_recompute.distinct())
            readings = new_rows.unionByName(
                prior_latest.join(profiles_to_recompute, "profile_id", "anti")
            )
            if not profiles_to_recompute.isEmpty():
                readings = readings.unionByName(
                    unchanged_rows.join(profiles_to_recompute, "profile_id", "semi")
                )
            readings = materialize(readings)
        stale_alerts = alerts_table.read(schema, before=batch_id).join(
            profiles_to_recompute, "profile_id", "semi"
        )
        alerts_table.update(
            inventory_drops(readings), gone=stale_alerts, version=batch_id
        )
        latest_readings = get_latest_rows(readings, ["profile_id"], _ORDER_COLUMNS)
        latest_readings_table.update(
            latest_readings, gone=profiles_to_recompute, version=batch_id
        )

    process_snapshot_batches(tables, state_dir, inventory_readings, process_batch)
    return alerts_table.read(schema)


def inventory_readings(snapshots: DataFrame) -> DataFrame:
    """Select snapshots with a valid inventory value, excluding 0, which failed calls also store."""
    has_valid_value = (F.col("status") == "success") & (F.col("inventory_value") > 0)
    return snapshots.filter(has_valid_value & F.col("parsed_at").isNotNull()).select(
        F.col("id").alias("snapshot_id"),
        "profile_id",
        "session_id",
        "parsed_at",
        "inventory_value",
    )


def inventory_drops(readings: DataFrame) -> DataFrame:
    """Return the readings whose value is at most half that of the profile's previous reading.

    Unlike the store, a feed may hold any number of snapshots per profile, so each profile's history
    is split into range buckets.
    """
    with_previous = with_preceding_aggregates(
        bucket_by_range(readings, ["profile_id"], _ORDER_COLUMNS),
        keys=["profile_id"],
        order=_ORDER_COLUMNS,
        slices=F.col(BUCKET_COL),
        maxima={"previous": F.struct(*_ORDER_COLUMNS, "inventory_value")},
    )
    drops = with_previous.filter(
        2 * F.col("inventory_value") <= F.col("previous.inventory_value")
    )
    previous_cols = [
        F.col("previous")[source].alias(name)
        for name, source in _PREVIOUS_COLUMNS.items()
    ]
    return drops.select(*readings.columns, *previous_cols)


def _find_profiles_with_late_data(
    new_readings: DataFrame, latest_readings: DataFrame
) -> DataFrame:
    high_water_marks = latest_readings.select(
        "profile_id", F.struct(*_ORDER_COLUMNS).alias("newest")
    )
    late_readings = new_readings.join(high_water_marks, "profile_id").filter(
        F.struct(*_ORDER_COLUMNS) < F.col("newest")
    )
    return late_readings.select("profile_id")
