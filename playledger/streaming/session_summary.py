"""Per-run summary metrics, updated incrementally as snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.measures import (
    MONEY_SUM_TYPE,
    exact_mean,
    money_sum,
    zero_if_null,
    total_value,
)
from playledger.sources.folders import create_empty_df
from playledger.sources.store import TableReader
from playledger.sources.versions import VersionedTable
from playledger.streaming.snapshot_feed import SnapshotBatch, process_snapshot_batches

_COUNT_COLUMNS = ["snapshots", "games", "level_sum", "levels"]
_STATE_SCHEMA = f"session_id bigint, country string, {' bigint, '.join(_COUNT_COLUMNS)} bigint, value {MONEY_SUM_TYPE}"


def track_session_summary(tables: TableReader, state_dir: str) -> DataFrame:
    """Merge new snapshots from `tables` into the summary in `state_dir` and return it.

    Streaming aggregations do not support distinct counts, so the state holds one row of sums per
    run and country. Each micro-batch adds its snapshots and subtracts those it replaces. If a
    profile in the batch has changed country, its earlier snapshots are reassigned to the new one.
    """
    spark = tables.spark
    sums_table = VersionedTable(spark, f"{state_dir}/sums")
    summary_table = VersionedTable(spark, f"{state_dir}/session_summary")
    countries_table = VersionedTable(
        spark, f"{state_dir}/countries", key=["profile_id"]
    )

    def process_batch(batch: SnapshotBatch) -> None:
        batch_id, new_rows, retracted_rows, unchanged_rows = batch
        current_countries = tables.profiles.select(
            F.col("id").alias("profile_id"), "country"
        )
        prior_countries = countries_table.read(
            current_countries.schema, before=batch_id
        )
        batch_countries = (
            new_rows.select("profile_id")
            .distinct()
            .join(current_countries, "profile_id", "left")
        )
        batch_countries = countries_table.update(batch_countries, version=batch_id)

        country_pairs = batch_countries.join(
            prior_countries.withColumnRenamed("country", "earlier"), "profile_id"
        )
        changed_profiles = country_pairs.filter(
            ~F.col("country").eqNullSafe(F.col("earlier"))
        )
        if batch_id and not changed_profiles.isEmpty():
            reassigned_rows = unchanged_rows.join(
                changed_profiles, "profile_id", "semi"
            )
            new_rows = new_rows.unionByName(reassigned_rows)
            retracted_rows = retracted_rows.unionByName(reassigned_rows)
        deltas = _compute_deltas(new_rows, batch_countries, 1).unionByName(
            _compute_deltas(retracted_rows, prior_countries, -1)
        )
        state = _sum_deltas(
            sums_table.read(deltas.schema, before=batch_id).unionByName(deltas)
        )
        summary_table.write(
            _aggregate_by_session(sums_table.write(state, version=batch_id)),
            version=batch_id,
        )

    process_snapshot_batches(tables, state_dir, _select_measures, process_batch)
    return summary_table.read(
        _aggregate_by_session(create_empty_df(spark, _STATE_SCHEMA)).schema
    )


def _select_measures(snapshots: DataFrame) -> DataFrame:
    value = total_value().alias("value")
    return snapshots.select(
        "session_id", "profile_id", "account_level", "games_count", value
    )


def _compute_deltas(measures: DataFrame, countries: DataFrame, sign: int) -> DataFrame:
    """Return each snapshot's signed contribution to the sums for its run and country."""
    level = F.col("account_level")
    multiplier = F.lit(sign).cast("bigint")
    counts = F.lit(1), F.col("games_count"), level, level.isNotNull().cast("int")
    return measures.join(countries, "profile_id", "left").select(
        "session_id",
        "country",
        *(
            (multiplier * count).alias(name)
            for name, count in zip(_COUNT_COLUMNS, counts)
        ),
        (sign * F.col("value")).cast(MONEY_SUM_TYPE).alias("value"),
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("session_id", "country").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        money_sum("value").alias("value"),
    )
    return totals.filter(F.col("snapshots") > 0)


def _aggregate_by_session(sums: DataFrame) -> DataFrame:
    return sums.groupBy("session_id").agg(
        F.sum("snapshots").alias("snapshots"),
        F.count("country").alias("countries_count"),
        zero_if_null(F.sum("games")).alias("total_games"),
        exact_mean(F.sum("level_sum"), F.sum("levels")).alias("avg_level"),
        money_sum("value").alias("grand_total_value"),
    )
