"""Tests that shard assignments are balanced, contiguous, deterministic and uniformly shuffled."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from playledger.llm import jobs, sharding
from playledger.llm.tables import read_table
from tests.comparison import data_dir, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)


def assert_round_robin(assignments, num_shards):
    assert sorted(slot * num_shards + shard for shard, slot in assignments) == list(
        range(len(assignments))
    )
    assert all(0 <= shard < num_shards for shard, _ in assignments)


def test_writes_sample_documents_in_slot_order(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    output_dir = tmp_path / "shards"
    manifest_df = jobs.shard_documents(spark, input_dir, str(output_dir))
    assert collect_sorted_rows(
        manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in collect_sorted_rows(
            read_table(spark, input_dir, "documents"), "doc_id", "text"
        )
    ]
    assert_round_robin(collect_sorted_rows(manifest_df, "shard", "slot"), 16)
    assert len(list(output_dir.glob("shard=*"))) == 16
    for file in output_dir.glob("*/*.parquet"):
        assert (np.diff(pq.ParquetFile(file).read()["slot"].to_numpy()) > 0).all()
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.shard_documents(spark, input_dir, str(output_dir))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_assigns_shard_and_slot_to_every_edge_case_row(spark, tmp_path, rows):
    docs_df = with_conflicting_columns(make_df(spark, rows)).withColumn(
        "slot", F.lit("replaced")
    )
    written_df = sharding.write_shards(docs_df, str(tmp_path / "shards"), shards=4)
    assert sorted(written_df.columns) == sorted([*docs_df.columns, "shard"])
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "bucket"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "bucket")
    assert_round_robin(collect_sorted_rows(written_df, "shard", "slot"), 4)


def test_assignments_depend_on_seed_not_partitioning(spark, many_partitions):
    docs_df = make_df(spark, [(doc_id, "text") for doc_id in range(2000)])

    def get_slots(df, seed):
        assigned_df = sharding.assign_shards(df, 1, seed, bucket_bytes=400)
        assert "Python" not in get_physical_plan(assigned_df)
        return [slot for _, slot in collect_sorted_rows(assigned_df, "doc_id", "slot")]

    baseline = get_slots(docs_df, 1)
    repartitioned = get_slots(docs_df.repartition(7), 1)
    reseeded = get_slots(docs_df, 2)
    assert baseline == repartitioned
    assert np.allclose(
        np.corrcoef([range(2000), baseline, reseeded]), np.eye(3), atol=0.08
    )


def test_heavily_duplicated_rows_are_spread_evenly(spark):
    docs_df = make_df(spark, [(i if i % 3 else None, "text") for i in range(3000)])
    assigned_df = sharding.assign_shards(docs_df, 1, bucket_rows=50)
    decile_counts = Counter(
        slot // 300
        for slot, in collect_sorted_rows(assigned_df.filter("doc_id IS NULL"), "slot")
    )
    assert len(decile_counts) == 10 and max(decile_counts.values()) < 130


def test_fisher_yates_permutations_are_uniformly_distributed(spark):
    permutations_df = spark.range(24_000).select(
        sharding.fisher_yates(F.lit(4), F.col("id")).alias("deck")
    )
    counts = collect_sorted_rows(permutations_df.groupBy("deck").count())
    assert len(counts) == 24
    assert all(
        sorted(permutation) == [0, 1, 2, 3] and 880 < count < 1120
        for permutation, count in counts
    )
