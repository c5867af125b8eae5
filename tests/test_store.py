"""Test store layout, versioning, ID allocation, and the jobs that modify or delete rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playledger import schemas
from playledger.functions.measures import total_value
from playledger.operators import runs
from playledger.plans.audits import jobs as audits
from playledger.plans.maintenance import jobs as maintenance
from playledger.plans.streams.jobs import stream_incomplete_inputs
from playledger.schemas import (
    OBSERVATIONS,
    PROFILES,
    SESSIONS,
    SNAPSHOTS,
    STORED_TABLES,
)
from playledger.scratch import materialize, new_scratch_path, tidy_scratch
from playledger.sources.folders import exists
from playledger.sources.json_lines import LandingZone
from playledger.sources.store import Store, TableReader
from playledger.sources.versions import VersionedTable, publish
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import account, append_parquet_files, day, make_df, make_landed_run
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return TableReader(
        spark,
        append_parquet_files(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
        ),
    )


def snapshots(*keys):
    return [dict(zip(["id", "session_id", "profile_id"], key)) for key in keys]


def success(session_id, account_id, **overrides):
    key = {"session_id": session_id, "input_pos": 1, "account_id": account_id}
    return {**key, "success": True, "parsed_at": day(session_id), **overrides}


def test_store_round_trip_preserves_rows_and_schema(spark, awkward, tmp_path):
    store = Store(spark, tmp_path)
    store.copy_missing(awkward, STORED_TABLES)
    for table in STORED_TABLES:
        copied_df = TableReader(spark, tmp_path).read(table)
        assert copied_df.dtypes == list(table.columns.items())
        assert collect_sorted_rows(copied_df) == collect_sorted_rows(
            awkward.read(table)
        )
    assert store.snapshots.filter(
        ~F.col("total_value").eqNullSafe(total_value())
    ).isEmpty()


def test_conform_fills_missing_columns_with_defaults_and_preserves_nulls(spark):
    df = spark.createDataFrame([(1, None)], "id int, games_count int")
    conformed_df = SNAPSHOTS.conform(df)
    assert collect_sorted_rows(
        conformed_df, "account_level", "games_count", "status"
    ) == [(0, None, "success")]


def test_write_overwrites_only_affected_session_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write(
        SNAPSHOTS, make_df(spark, SNAPSHOTS, snapshots((1, 1, 1), (2, 2, 1), (3, 2, 2)))
    )
    store.write(SNAPSHOTS, make_df(spark, SNAPSHOTS, snapshots((4, 2, 3))))
    assert collect_sorted_rows(store.snapshots, "id") == [(1,), (4,)]
    session_df = store.read(SNAPSHOTS, sessions=[2, 99])
    assert collect_sorted_rows(session_df, "id", "session_id") == [(4, 2)]
    assert len(session_df.inputFiles()) == 1


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(2))
    with pytest.raises(PySparkException):
        table.write(spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull()))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.write(table.read().filter("id = 1"))
    assert collect_sorted_rows(table.read()) == [(1,)]


def test_updates_upsert_by_key_and_are_periodically_compacted(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["id"], max_changes=2)
    expected = {}
    for step in range(5):
        previous_rows = sorted(expected.items())
        updates_df = spark.range(step, step + 3).withColumn("step", F.lit(step))
        table.update(updates_df, gone=spark.range(step - 2, step + 1, 2))
        expected.pop(step - 2, None)
        expected |= dict.fromkeys(range(step, step + 3), step)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert (
            collect_sorted_rows(table.read(updates_df.schema, before=step))
            == previous_rows
        )
    assert [version[:2] for version in table.versions()] == [
        (4, False),
        (3, False),
        (2, True),
    ]
    assert len(table.superseded()) == 3


def test_session_counters_support_values_beyond_int32(spark, tmp_path):
    store = Store(spark, tmp_path)
    sessions_df = make_df(spark, SESSIONS, [{"id": 1}])
    counts_df = runs.count_outcomes(make_df(spark, OBSERVATIONS, [success(1, "a")]))
    counts_df = counts_df.withColumns(
        dict.fromkeys(runs.COUNTERS[:2], F.lit(3_000_000_000))
    )
    store.write(SESSIONS, runs.close_sessions(sessions_df, counts_df))
    assert collect_sorted_rows(store.sessions, *runs.COUNTERS) == [
        (3_000_000_000, 3_000_000_000, 0)
    ]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path).read(PROFILES)
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        TableReader(spark, tmp_path).read(PROFILES)


def test_materialize_writes_to_checkpoint_directory(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_scratch_cleanup_removes_only_intermediate_results_from_its_context(spark):
    existing_df = materialize(spark.range(1))
    with tidy_scratch(spark):
        (intermediate_path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        published_df = publish(
            spark.range(2), new_scratch_path(spark, "pages"), "numbers"
        )
    assert not exists(spark, intermediate_path)
    assert (existing_df.count(), published_df.count()) == (1, 2)


def test_create_missing_preserves_existing_unversioned_tables(spark, tmp_path):
    store = Store(
        spark,
        append_parquet_files(tmp_path, {PROFILES: [{"id": 4, "account_id": "a"}]}),
    )
    store.create_missing([PROFILES, SNAPSHOTS])
    assert collect_sorted_rows(store.profiles, "id", "account_id") == [(4, "a")]
    assert store.snapshots.isEmpty()


def test_reserved_ids_skip_orphaned_foreign_keys_and_are_never_reused(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.write(PROFILES, make_df(spark, PROFILES, [{"id": 1, "account_id": "a"}]))
    store.write(SNAPSHOTS, make_df(spark, SNAPSHOTS, snapshots((1, 1, 7))))
    assert [store.reserve_ids(PROFILES, count) for count in (3, 0, 1)] == [8, 11, 11]
    copied_store = Store(spark, tmp_path / "copy")
    copied_store.copy_missing(store, [PROFILES])
    assert copied_store.reserve_ids(PROFILES, 1) == 12


def test_in_place_upsert_rewrites_only_affected_sessions_and_is_idempotent(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    store.write(PROFILES, make_df(spark, PROFILES, [{"id": 1, "account_id": "a"}]))
    store.write(
        SNAPSHOTS, make_df(spark, SNAPSHOTS, snapshots((1, 1, 1), (2, 2, 1), (3, 2, 5)))
    )
    staged_rows = [
        success(2, "a", games_count=4),
        success(3, "b"),
        success(4, "c", country="x" * 11),
    ]
    append_parquet_files(tmp_path, {OBSERVATIONS: staged_rows})
    unaffected_files = store.read(SNAPSHOTS, sessions=[1]).inputFiles()

    merged_df = maintenance.upsert_snapshots(spark, store.location, store.location)
    assert collect_sorted_rows(merged_df, "id", "action") == [
        (1, "kept"),
        (2, "updated"),
        (4, "inserted"),
    ]
    stored_rows = collect_sorted_rows(store.snapshots)
    assert [row[:3] for row in stored_rows] == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 2, 5),
        (4, 3, 6),
    ]
    rejected_df = VersionedTable(spark, f"{tmp_path}/unstorable_observations").read()
    assert collect_sorted_rows(rejected_df, "account_id", "reasons") == [
        ("c", ["country_length"])
    ]

    maintenance.upsert_snapshots(spark, store.location, store.location)
    assert collect_sorted_rows(store.snapshots) == stored_rows
    assert store.read(SNAPSHOTS, sessions=[1]).inputFiles() == unaffected_files


def test_jobs_read_landing_zone_and_create_missing_game_tables(spark, tmp_path):
    base_dir = str(tmp_path)
    run_tables = make_landed_run(1, (1, "ann", "DE", 3, 2, 0), None)
    LandingZone(spark, base_dir).land_answers(
        make_df(spark, schemas.RESPONSES, run_tables[schemas.RESPONSES])
    )
    LandingZone(spark, base_dir).land_lists(
        make_df(spark, schemas.INPUTS, run_tables[schemas.INPUTS])
    )
    Store(spark, base_dir).create_missing([PROFILES])

    ownership_df = maintenance.upsert_profile_games(spark, base_dir, base_dir)
    assert collect_sorted_rows(ownership_df, "account_id", "app_id", "action") == [
        (account(1), 1, "inserted")
    ]
    assert collect_sorted_rows(
        TableReader(spark, base_dir).games, "id", "game_name"
    ) == [(1, "App 1")]
    assert collect_sorted_rows(
        stream_incomplete_inputs(spark, base_dir), "input_pos"
    ) == [(2,)]


def test_import_preserves_ids_and_quarantines_invalid_rows(spark, awkward, tmp_path):
    maintenance.import_snapshots(spark, awkward.location, str(tmp_path))
    keys = collect_sorted_rows(
        Store(spark, tmp_path).snapshots, "id", "session_id", "profile_id"
    )
    assert set(
        collect_sorted_rows(awkward.snapshots, "id", "session_id", "profile_id")
    ) < set(keys)
    assert len({key[0] for key in keys}) == len(keys)
    rejected_df = VersionedTable(spark, f"{tmp_path}/rejected_imports").read()
    violations_df = audits.validate_imports(spark, awkward.location)
    quarantined_df = rejected_df.select("line_no", F.explode("reasons"))
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        violations_df, "line_no", "reason"
    )


def test_erasure_purges_rows_from_all_files_and_is_idempotent(spark, awkward, tmp_path):
    first_output = tmp_path / "first"
    second_output = tmp_path / "second"
    maintenance.erase_requested(spark, awkward.location, str(first_output))
    requests = awkward.delete_requests.toArrow().to_pylist()
    erased_ids = {request["profile_id"] for request in requests} - {None}
    assert erased_ids
    for table, column in [(PROFILES, "id"), (SNAPSHOTS, "profile_id")]:
        for path in Path(first_output, table.name).rglob("*.parquet"):
            assert erased_ids.isdisjoint(
                pq.ParquetFile(path).read()[column].to_pylist()
            )

    append_parquet_files(first_output, {schemas.DELETE_REQUESTS: requests})
    summary_df = maintenance.erase_requested(
        spark, str(first_output), str(second_output)
    )
    assert collect_sorted_rows(summary_df, "removed") == [(0,)] * 5
    assert Store(spark, second_output).highest_id(PROFILES) == awkward.highest_id(
        PROFILES
    )
    with pytest.raises(FileExistsError):
        maintenance.erase_requested(spark, str(first_output), str(first_output))


def test_orphan_rows_are_written_to_output(spark, awkward, tmp_path):
    audits.orphan_rows(spark, awkward.location, str(tmp_path))
    orphans_df = VersionedTable(
        spark, f"{tmp_path}/orphans/profile_games/game_id"
    ).read()
    assert collect_sorted_rows(orphans_df) == collect_sorted_rows(
        awkward.ownership.filter("game_id >= 16")
    )


def test_constraint_check_counts_violations_by_type(spark, tmp_path):
    rows = snapshots((1, 1, 1), (2, 1, 1), (3, 99, 1), (4, None, 1), (5, None, 1))
    rows[0] |= {"library_value": "99999999.99", "inventory_value": "0.01"}
    tables = {
        SESSIONS: [{"id": 1, "status": "done"}, {"id": 2}],
        PROFILES: [
            {"id": 1, "account_id": "x" * 51, "country": "Неизвестно"},
            {"id": 2, "account_id": None, "country": "x" * 11},
        ],
        SNAPSHOTS: rows,
    }
    report_df = audits.check_store_constraints(
        spark, append_parquet_files(tmp_path, tables)
    )
    assert collect_sorted_rows(report_df) == [
        ("parse_sessions", "bad_status", 1),
        ("profile_snapshots", "known_session_id", 1),
        ("profile_snapshots", "total_range", 1),
        ("profile_snapshots", "unique_session_id_profile_id", 2),
        ("profiles", "account_id_length", 1),
        ("profiles", "country_length", 1),
        ("profiles", "missing_account_id", 1),
    ]
