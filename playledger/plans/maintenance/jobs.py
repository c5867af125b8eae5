"""Maintenance jobs that each apply a single change to the stored tables.

Each job writes the updated state of the tables it modifies to a store at `output`, and returns
rows read back from that store. Merged tables include a column recording the action taken on each
row. To update a store in place, pass it as both `tables_dir` and `output`; only erasure jobs
require a new store.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.erasing import copy_store_with_erasure
from playledger.functions.measures import money_sum
from playledger.operators import decoding, erasure, merges, quality, runs
from playledger.schemas import (
    ATTRIBUTES,
    GAMES,
    INPUT_KEY,
    MEASURES,
    OWNERSHIP,
    PROFILES,
    SESSIONS,
    SNAPSHOTS,
    STORED_TABLES,
    TableSpec,
)
from playledger.scratch import materialize, new_scratch_path
from playledger.session import run_concurrently
from playledger.sources.store import Store, TableReader
from playledger.sources.versions import publish

_SNAPSHOT_STATE_COLUMNS = ["parsed_at", "status", "error_message"]


def store_tables(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write all five tables in the store layout, and return snapshots joined to their parents."""
    store = _store(spark, output)
    store.copy_missing(TableReader(spark, tables_dir), STORED_TABLES)
    session_dates = store.sessions.selectExpr("id AS session_id", "parse_date")
    return (
        store.snapshots.join(session_dates, "session_id", "left")
        .join(merges.profile_keys(store.profiles), "profile_id", "left")
        .select(
            "id",
            "session_id",
            "profile_id",
            "parse_date",
            "account_id",
            *MEASURES,
            "total_value",
            *_SNAPSHOT_STATE_COLUMNS,
        )
    )


def open_sessions(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Register each newly landed run as a pending session, and return all sessions."""
    tables = TableReader(spark, tables_dir)
    store = _store(spark, output)
    store.write(SESSIONS, runs.open_sessions(tables.sessions, tables.inputs), "opened")
    return store.read(SESSIONS, "opened boolean").select(
        "id",
        "opened",
        "parse_time",
        "parse_date",
        "parse_time_display",
        "timestamp_str",
        *runs.cast_counters_to_int().values(),
        "status",
    )


def close_sessions(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Close stored sessions that have staged observations, set their counts, and return all."""
    tables = TableReader(spark, tables_dir)
    store = _store(spark, output)
    counts = runs.count_outcomes(tables.observations.dropDuplicates(INPUT_KEY))
    store.write(SESSIONS, runs.close_sessions(tables.sessions, counts), "closed")
    sessions = store.read(SESSIONS, "closed boolean")
    return sessions.select("id", "closed", *runs.COUNTERS, "status", "updated_at")


def split_outcomes(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Split the staged observations into deduplicated success and failure tables."""
    output_dir = output or new_scratch_path(spark, "outcomes")
    observations = TableReader(spark, tables_dir).observations
    successes, failures = (
        df.dropDuplicates(INPUT_KEY) for df in runs.split_outcomes(observations)
    )
    successes, failures = run_concurrently(
        spark,
        partial(publish, successes, output_dir, "successes"),
        partial(publish, failures, output_dir, "failures"),
    )
    routed = successes.drop("error_code").withColumn("route", F.lit("success"))
    routed = routed.unionByName(
        failures.withColumn("route", F.lit("failure")), allowMissingColumns=True
    )
    return routed.select(
        *INPUT_KEY, "route", "account_input", "account_id", "error_code"
    )


def upsert_profiles(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert profiles from the staged observations, keeping the latest attributes.

    Successful observations that fail validation are quarantined in `unstorable_observations`.
    """
    store = _store(spark, output)
    _merge_profiles(TableReader(spark, tables_dir), store)
    profiles = store.read(PROFILES, "action string")
    return profiles.select(
        "account_id", "id", *ATTRIBUTES, "first_seen", "last_updated", "action"
    )


def upsert_snapshots(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert profiles and snapshots from the staged observations.

    Each snapshot uses the account's last entry in the session. Snapshots with no matching profile
    are still written, but are omitted from the result because they have no account ID.
    """
    tables = TableReader(spark, tables_dir)
    store = _store(spark, output)
    _merge_profiles(tables, store)
    updates = quality.filter_valid_observations(tables.observations)
    merge = partial(merges.upsert_snapshots, profiles=store.profiles)
    return (
        _merge_snapshots(tables, store, updates, merge)
        .join(merges.profile_keys(store.profiles), "profile_id")
        .select(
            "session_id",
            "account_id",
            "id",
            *MEASURES,
            *_SNAPSHOT_STATE_COLUMNS,
            "action",
        )
    )


def import_snapshots(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Restore snapshots from an unvalidated dump, and return all snapshots.

    Rows that violate a constraint are written to `rejected_imports` with the rejection reasons.
    """
    tables = TableReader(spark, tables_dir)
    store = _store(spark, output)
    imports = materialize(
        quality.check_imports(tables.imports, tables.sessions, tables.profiles)
    )
    is_valid = F.array_size("reasons") == 0
    publish(imports.filter(~is_valid), store.location, "rejected_imports")
    return _merge_snapshots(
        tables, store, imports.filter(is_valid), merges.import_snapshots
    ).select(
        "session_id",
        "profile_id",
        *MEASURES,
        "total_value",
        *_SNAPSHOT_STATE_COLUMNS,
        "action",
    )


def upsert_game_catalog(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the game catalog from owned-games responses: insert new games and update names."""
    tables = TableReader(spark, tables_dir)
    store = _store(spark, output)
    game_lists = decoding.latest_game_lists(tables.answers("games"), game_name="string")
    game_names = merges.newest_game_names(decoding.explode_game_lists(game_lists))
    _merge(tables, store, GAMES, merges.upsert_game_catalog, game_names)
    games = store.read(GAMES, "action string")
    return games.select("app_id", "id", "game_name", "created_at", "action")


def upsert_profile_games(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert game ownership and the latest playtimes from owned-games responses.

    Stub parent rows are inserted first for unknown accounts and games, to avoid orphan rows.
    """
    tables = TableReader(spark, tables_dir)
    store = _store(spark, output)
    owned_games = decoding.build_account_games(
        tables.inputs,
        tables.answers("vanity"),
        tables.answers("games"),
        playtime_forever="int",
        playtime_2weeks="int",
    )
    playtimes = materialize(merges.newest_playtimes(owned_games))
    run_concurrently(
        spark,
        partial(_merge, tables, store, PROFILES, merges.add_owners, playtimes),
        partial(_merge, tables, store, GAMES, merges.add_owned_games, playtimes),
    )
    profiles, games = store.profiles, store.games
    merged = merges.upsert_ownership(
        tables.read_if_any(OWNERSHIP), playtimes, profiles, games
    )
    store.write(OWNERSHIP, merged, "action")
    ownership = store.read(OWNERSHIP, "action string")
    return (
        ownership.join(merges.game_keys(games), "game_id")
        .join(merges.profile_keys(profiles), "profile_id")
        .select(
            "account_id", "app_id", *ownership.drop("profile_id", "game_id").columns
        )
    )


def delete_sessions(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write a new store without the requested sessions, and summarize each remaining session."""
    store = _cascade_delete(TableReader(spark, tables_dir), output, [SESSIONS])
    totals = store.snapshots.groupBy("session_id").agg(
        F.count("*").alias("snapshots"), money_sum("total_value").alias("total_value")
    )
    return _summarize_remaining(store.sessions, "session_id", totals)


def delete_profiles_and_games(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write a new store without the requested profiles and games or any rows that reference them.

    Returns the remaining snapshot and owned-game counts for each profile.
    """
    store = _cascade_delete(TableReader(spark, tables_dir), output, [PROFILES, GAMES])
    ownership = store.read_if_any(OWNERSHIP)
    return _summarize_remaining(
        store.profiles,
        "profile_id",
        store.snapshots.groupBy("profile_id").agg(F.count("*").alias("snapshots")),
        ownership.groupBy("profile_id").agg(F.count("*").alias("owned_games")),
    )


def erase_requested(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all delete requests at once, writing a complete replacement store.

    Returns the kept and removed row counts for each table as an audit record.
    """
    tables = TableReader(spark, tables_dir)
    store = _cascade_delete(tables, output, erasure.TARGET_COLUMNS)

    def count_rows(source: TableReader, alias: str) -> DataFrame:
        table_counts = (
            source.read(table).agg(
                F.lit(table.name).alias("table_name"), F.count("*").alias(alias)
            )
            for table in STORED_TABLES
            if store.has(table)
        )
        return reduce(DataFrame.unionByName, table_counts)

    counts = count_rows(tables, "before").join(count_rows(store, "kept"), "table_name")
    return counts.select(
        "table_name", "kept", (F.col("before") - F.col("kept")).alias("removed")
    )


def _store(spark: SparkSession, output: str | None) -> Store:
    return Store(spark, output or new_scratch_path(spark, "store"))


def _merge(
    tables: TableReader,
    store: Store,
    table: TableSpec,
    merge: Callable[..., DataFrame],
    updates: DataFrame,
) -> None:
    """Apply the upsert function `merge` and rewrite all of `table` with each row's `action`."""
    existing = tables.read_if_any(table)
    upserted = merge(
        existing, updates, partial(store.reserve_ids, table, source=tables)
    )
    store.write(table, merges.next_state(existing, upserted), "action")


def _merge_profiles(tables: TableReader, store: Store) -> None:
    updates = quality.filter_valid_observations(tables.observations)
    merge = partial(_merge, tables, store, PROFILES, merges.upsert_profiles, updates)
    invalid = quality.find_invalid_observations(tables.observations)
    quarantine = partial(publish, invalid, store.location, "unstorable_observations")
    run_concurrently(tables.spark, merge, quarantine)


def _merge_snapshots(
    tables: TableReader,
    store: Store,
    updates: DataFrame,
    merge: Callable[..., DataFrame],
) -> DataFrame:
    """Merge `updates` into the affected sessions; other sessions are copied only to a new store."""
    is_affected = runs.session_filter(runs.collect_session_ids(updates))
    new_ids = partial(store.reserve_ids, SNAPSHOTS, source=tables)
    existing = tables.snapshots.filter(is_affected)
    merged = merges.next_state(existing, merge(existing, updates, new_ids=new_ids))
    if not (store.location == tables.location and store.has(SNAPSHOTS)):
        merged = merged.unionByName(
            tables.snapshots.filter(~is_affected), allowMissingColumns=True
        )
    store.write(SNAPSHOTS, merged, "action")
    action = F.when(is_affected, F.col("action")).otherwise("kept")
    return store.read(SNAPSHOTS, "action string").withColumn("action", action)


def _cascade_delete(
    tables: TableReader, output: str | None, parents: Collection[TableSpec]
) -> Store:
    store = _store(tables.spark, output)
    copy_store_with_erasure(store, tables, parents)
    return store


def _summarize_remaining(
    parents: DataFrame, join_key: str, *aggregates: DataFrame
) -> DataFrame:
    """Full outer join parent IDs to their child `aggregates`, filling missing totals with 0."""
    summary = parents.select(F.col("id").alias(join_key), F.lit(True).alias("stored"))
    for aggregate in aggregates:
        summary = summary.join(aggregate, join_key, "full")
    return summary.fillna(False).fillna(0)
