"""Track each account's latest metrics and peak value from a stream of observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.measures import total_value
from playledger.schemas import INPUT_KEY, OBSERVATION_ORDER
from playledger.sources.versions import VersionedTable
from playledger.streaming.batches import Journal, catch_up

_LATEST_FIELDS = ["nickname", "account_level", "games_count", "total_value"]


def track_accounts(observations: DataFrame, folder: str) -> DataFrame:
    """Merge new rows from the `observations` stream into the state in `folder`, and return it."""
    spark = observations.sparkSession
    journal = Journal(spark, folder)
    state_table = VersionedTable(spark, f"{folder}/account_state", key=["account_id"])
    successful_df = (
        observations.filter(F.col("success") & F.col("account_id").isNotNull())
        .withColumn("total_value", total_value())
        .select("account_id", *OBSERVATION_ORDER, *_LATEST_FIELDS)
    )
    schema = _to_account_state(successful_df).schema

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = journal.append(journal.unseen(batch_df, batch_id, INPUT_KEY), batch_id)
        prior_state_df = state_table.read(schema, before=batch_id).join(
            new_df, "account_id", "semi"
        )
        state_table.update(
            _merge_states(prior_state_df.unionByName(_to_account_state(new_df))),
            version=batch_id,
        )

    catch_up(successful_df, folder, upsert_batch)
    return state_table.read(schema).select(
        "account_id",
        "observations",
        "first_seen",
        F.col("latest.parsed_at").alias("last_seen"),
        *(f"latest.{name}" for name in _LATEST_FIELDS),
        "peak_value",
    )


def _to_account_state(observations: DataFrame) -> DataFrame:
    """Convert each successful observation into a single-observation account state."""
    return observations.select(
        "account_id",
        F.lit(1).cast("bigint").alias("observations"),
        F.col("parsed_at").alias("first_seen"),
        F.struct(*OBSERVATION_ORDER, *_LATEST_FIELDS).alias("latest"),
        F.col("total_value").alias("peak_value"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("account_id").agg(
        F.sum("observations").alias("observations"),
        F.min("first_seen").alias("first_seen"),
        F.max("latest").alias("latest"),
        F.max("peak_value").alias("peak_value"),
    )
