"""Test landing zone files, exports, reports, account files and database sources."""

import json
import os
import sqlite3
import uuid
from contextlib import closing

import pytest
from py4j.protocol import Py4JJavaError
from playledger.schemas import (
    INPUTS,
    OBSERVATIONS,
    PROFILES,
    RESPONSES,
    SESSIONS,
    SNAPSHOTS,
)
from playledger.sources.account_files import read_account_file
from playledger.sources.database import Database, copy_database
from playledger.sources.json_lines import (
    OTHER_ENDPOINTS,
    LandingZone,
    export_by_session,
)
from playledger.sources.sqlite_files import ROWS_PER_BATCH
from playledger.sources.store import Store, TableReader
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import day, make_df
from tests.comparison import collect_sorted_rows

EDGE_CASE_TABLES = generate_edge_case_tables(seed=5)


def test_landing_zone_round_trip_preserves_rows(spark, tmp_path):
    landing = LandingZone(spark, str(tmp_path))
    inputs_df, responses_df = (
        make_df(spark, table, EDGE_CASE_TABLES[table]) for table in (INPUTS, RESPONSES)
    )
    landing.land_answers(responses_df)
    landing.land_lists(inputs_df)
    assert collect_sorted_rows(landing.lists()) == collect_sorted_rows(inputs_df)
    assert collect_sorted_rows(landing.answers()) == collect_sorted_rows(responses_df)
    other_endpoints_df = landing.answers(OTHER_ENDPOINTS).select("endpoint").distinct()
    assert collect_sorted_rows(other_endpoints_df) == [("",), ("Level",), ("a/б",)]


def test_malformed_landing_file_raises_on_read(spark, tmp_path):
    partition_dir = tmp_path / INPUTS.name / "session_id=1"
    partition_dir.mkdir(parents=True)
    # Synthetic JSON record, intentionally truncated.
    (partition_dir / "list.json").write_text('{"input_pos": 1, "account_in')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        collect_sorted_rows(LandingZone(spark, str(tmp_path)).lists())


def test_export_writes_plain_json_and_replaces_previous_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the export's")
    old_rows = [{"id": 1, "session_id": 1}, {"id": 2, "session_id": 2}]
    new_rows = [
        {
            "id": 3,
            "session_id": 2,
            "parsed_at": day(1, 0.000001),
            "error_message": "é\n",
        }
    ]
    for rows in (old_rows, new_rows):
        exported_df = export_by_session(
            make_df(spark, SNAPSHOTS, rows), str(tmp_path), "snapshots"
        )
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        make_df(spark, SNAPSHOTS, new_rows)
    )
    (path,) = max(tmp_path.glob("snapshots.jsonl/v*")).rglob("*.json")
    record = json.loads(path.read_text(encoding="utf-8"))
    assert list(record) == list(SNAPSHOTS.columns)
    assert (record["parsed_at"], record["status"]) == (
        "2024-01-01T10:00:00.000001Z",
        None,
    )
    assert (tmp_path / "notes.txt").exists()


def test_account_file_preserves_line_order_across_partitions(spark, tmp_path):
    lines = [f"entry {number % 90}" for number in range(300)]
    path = tmp_path / "accounts.txt"
    path.write_text("\n".join([*lines[:5], "", *lines[5:]]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        entries = collect_sorted_rows(read_account_file(spark, str(path), 7, day(1)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [entry[3] for entry in entries] == lines
    assert len({entry[2] for entry in entries}) == len(lines)
    assert {entry[:2] for entry in entries} == {(7, day(1))}


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of an empty in-memory Derby database in the test JVM."""
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"


@pytest.mark.parametrize("connections", [1, 7])
def test_jdbc_rows_are_copied_exactly_once(spark, database_url, tmp_path, connections):
    profiles_df = make_df(
        spark,
        PROFILES,
        [*EDGE_CASE_TABLES[PROFILES], {"id": -(10**15), "account_id": ""}],
    )
    profiles_df.write.jdbc(database_url, PROFILES.name)
    database = Database(spark, database_url, connections=connections)
    copy_database(database, Store(spark, tmp_path), [PROFILES])
    assert collect_sorted_rows(
        TableReader(spark, tmp_path).profiles
    ) == collect_sorted_rows(profiles_df)


def test_mismatched_database_column_names_require_mapping(spark, database_url):
    profiles_df = make_df(spark, PROFILES, EDGE_CASE_TABLES[PROFILES])
    profiles_df.withColumnRenamed("account_id", "platform_id").write.jdbc(
        database_url, PROFILES.name
    )
    with pytest.raises(ValueError, match="platform_id"):
        Database(spark, database_url).read(PROFILES)
    mapped_database = Database(
        spark, database_url, renames={"platform_id": "account_id"}
    )
    assert collect_sorted_rows(mapped_database.read(PROFILES)) == collect_sorted_rows(
        profiles_df
    )


def create_sqlite_profiles(directory, columns, rows):
    path = directory / "an installation?#%20.db"
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f"CREATE TABLE profiles ({', '.join(columns)})")
        connection.executemany(
            f"INSERT INTO profiles VALUES ({', '.join('?' * len(columns))})", rows
        )
    return f"sqlite:{path}"


@pytest.mark.parametrize("connections", [1, 7])
@pytest.mark.parametrize(
    "ids", [[], [-(2**63)], [-(2**63), -1, 0, 2**63 - 1], range(ROWS_PER_BATCH + 1)]
)
def test_sqlite_rows_are_read_exactly_once(spark, tmp_path, ids, connections):
    rows = [(profile_id,) for profile_id in ids]
    url = create_sqlite_profiles(tmp_path, ["id INTEGER PRIMARY KEY"], rows)
    assert (
        collect_sorted_rows(
            Database(spark, url, connections=connections).read(PROFILES), "id"
        )
        == rows
    )


def test_sqlite_timestamps_without_offset_default_to_utc(spark, tmp_path):
    timestamps = {
        "2024-01-01 10:00:00.000001": day(1, 0.000001),
        "2024-01-02T10:00:00Z": day(2),
        "2024-01-03 12:00:00+02:00": day(3),
        "2024-01-04 07:00:00-03:00": day(4),
        "2024-01-05": day(5, -10 * 3600),
        None: None,
    }
    url = create_sqlite_profiles(tmp_path, ["id", "changed"], enumerate(timestamps))
    profiles_df = Database(spark, url, renames={"changed": "last_updated"}).read(
        PROFILES
    )
    assert collect_sorted_rows(profiles_df, "id", "last_updated") == list(
        enumerate(timestamps.values())
    )


def test_missing_sqlite_file_is_not_created(spark, tmp_path):
    with pytest.raises(sqlite3.OperationalError, match="unable to open"):
        Database(spark, f"sqlite:{tmp_path}/missing.db").read(PROFILES)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("connections", [0, -1])
def test_sqlite_read_rejects_non_positive_connection_count(
    spark, tmp_path, connections
):
    url = create_sqlite_profiles(tmp_path, ["id"], [(1,)])
    with pytest.raises(ValueError, match="connections"):
        Database(spark, url, connections=connections).read(PROFILES)
