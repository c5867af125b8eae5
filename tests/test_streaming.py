"""Test that streaming jobs match batch results regardless of arrival order or failure point."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from playledger.plans.specifications import load_specification
from playledger.plans.streams import jobs
from playledger.schemas import INPUTS, OBSERVATIONS, RESPONSES, SNAPSHOTS
from playledger.sources import folders
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import append_parquet_files, day, make_df
from tests.comparison import assert_matches_sql, collect_sorted_rows

# Each case is (job, streaming source tables, number of tables written per micro-batch).
STREAM_CASES = [
    (jobs.stream_session_summary, [SNAPSHOTS], 4),
    (jobs.stream_account_state, [OBSERVATIONS], 2),
    (jobs.stream_endpoint_errors, [RESPONSES], 2),
    (jobs.stream_incomplete_inputs, [INPUTS, RESPONSES], 2),
    (jobs.stream_inventory_drops, [SNAPSHOTS], 3),
]


def make_micro_batches(streamed_tables, num_batches):
    """Return the edge-case tables, with `streamed_tables` randomly split across micro-batches."""
    tables = generate_edge_case_tables(seed=3)
    for table in streamed_tables:
        random.Random(4).shuffle(tables[table])
    batches = [
        {table: tables[table][i::num_batches] for table in streamed_tables}
        for i in range(num_batches)
    ]
    return [tables | batches[0], *batches[1:]]


def crash_after_writes(num_writes, run_job):
    """Call `run_job` and inject a failure immediately after `num_writes` table writes."""
    mark_complete = folders.mark_complete
    completed_dirs = []

    def mark_then_crash(spark, folder):
        mark_complete(spark, folder)
        completed_dirs.append(folder)
        if len(completed_dirs) == num_writes:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "mark_complete", mark_then_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_job()


@pytest.mark.parametrize(
    "job, streamed, writes", STREAM_CASES, ids=[s[0].__name__ for s in STREAM_CASES]
)
def test_late_data_duplicates_and_crashes_do_not_change_result(
    spark, tmp_path, job, streamed, writes
):
    source_dir = tmp_path / "tables"

    def run_job():
        return job(spark, str(source_dir), output=str(tmp_path / "output"))

    for batch, crash_point in zip(make_micro_batches(streamed, 3), [None, 1, writes]):
        append_parquet_files(source_dir, batch)
        if crash_point:
            crash_after_writes(crash_point, run_job)
        assert_matches_sql(run_job(), load_specification(job), str(source_dir))
    assert_matches_sql(run_job(), load_specification(job), str(source_dir))


def test_stream_raises_when_output_exists_without_checkpoint(spark, tmp_path):
    source_dir = append_parquet_files(tmp_path / "tables", {RESPONSES: []})
    (tmp_path / "output" / "endpoint_errors_stream" / "journal").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        jobs.stream_endpoint_errors(spark, source_dir, str(tmp_path / "output"))


def test_alerts_span_batches_and_late_snapshot_retracts_alert(spark, tmp_path):
    def process_batch(*readings):
        rows = [
            {"id": n, "session_id": n, "parsed_at": day(n), "inventory_value": value}
            | {"profile_id": 1, "status": "success"}
            for n, value in readings
        ]
        source_dir = append_parquet_files(tmp_path / "tables", {SNAPSHOTS: rows})
        alerts_df = jobs.stream_inventory_drops(
            spark, source_dir, str(tmp_path / "output")
        )
        return collect_sorted_rows(alerts_df, "snapshot_id", "previous_snapshot_id")

    assert process_batch((1, 100), (3, 50)) == [(3, 1)]
    assert process_batch((4, 20)) == [(3, 1), (4, 3)]
    assert process_batch((2, 70)) == [(4, 3)]
    assert process_batch((5, 15)) == [(4, 3)]


def test_alerts_for_skewed_profile_span_partitions(spark, tmp_path, many_partitions):
    rng = random.Random(5)
    rows = [
        {
            "id": n,
            "session_id": 1,
            "profile_id": rng.choice([0, n % 50]),
            "status": "success",
        }
        | {
            "parsed_at": day(rng.randrange(3)),
            "inventory_value": 3 ** rng.randrange(12),
        }
        for n in range(2000)
    ]
    source_dir = append_parquet_files(tmp_path, {SNAPSHOTS: rows})
    job = jobs.stream_inventory_drops
    assert_matches_sql(job(spark, source_dir), load_specification(job), source_dir)


def test_stream_reads_late_file_with_old_modification_time(spark, tmp_path):
    def process_file(input_pos, modified_at):
        row = {
            "session_id": 1,
            "input_pos": input_pos,
            "endpoint": "level",
            "fetched_at": day(1),
        }
        existing_paths = set(tmp_path.rglob("*"))
        source_dir = append_parquet_files(tmp_path / "tables", {RESPONSES: [row]})
        for path in set(tmp_path.rglob("*")) - existing_paths:
            os.utime(path, (modified_at.timestamp(),) * 2)
        windows_df = jobs.stream_endpoint_errors(
            spark, source_dir, str(tmp_path / "output")
        )
        return collect_sorted_rows(windows_df, "attempts")

    assert process_file(1, modified_at=day(90)) == [(1,)]
    assert process_file(2, modified_at=day(1)) == [(2,)]
