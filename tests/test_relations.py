"""Test connected components, co-ownership and library similarity against brute-force results."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from playledger.operators import cooccurrence, similarity, stripes
from playledger.operators.aliases import connected_components
from playledger.operators.similarity import compute_num_bands, find_similar_libraries
from playledger.schemas import OWNERSHIP
from tests.builders import make_df, make_ownership_rows
from tests.comparison import collect_sorted_rows


def test_connected_components_of_chain_star_and_cycle(spark, many_partitions):
    nodes = random.Random(1).sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:390]
    cycle = nodes[390:]
    hub = max(star)
    edges = [
        *zip(chain, chain[1:]),
        *((hub, node) for node in star * 2),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert collect_sorted_rows(roots_df) == sorted(expected)


@pytest.fixture
def tiny_chunks(spark, monkeypatch):
    """Shrink Arrow batches and per-task aggregation chunks so libraries span both boundaries."""
    monkeypatch.setattr(stripes, "ROWS_PER_CHUNK", 30)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("large", [0, 1, 12])
def test_top_cooccurring_games_are_exact_with_popular_game_and_large_libraries(
    spark, many_partitions, tiny_chunks, large
):
    rng = random.Random(2)
    catalogue = [-(2**62), *range(1, 119), 2**62]
    libraries = {
        profile: {0, *rng.sample(catalogue[:40], rng.randrange(6))}
        for profile in range(80)
    }
    libraries |= {
        100 + n: set(rng.sample(catalogue, rng.randrange(20, 90))) for n in range(large)
    }
    libraries[99] = {999}
    pair_counts = Counter(
        pair for games in libraries.values() for pair in permutations(games, 2)
    )
    expected = []
    for game in sorted({game for game, _ in pair_counts}):
        ranked = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == game
        )
        expected += [
            (game, rank, other, -count)
            for rank, (count, other) in enumerate(ranked[:5], 1)
        ]

    ownership_df = make_df(spark, OWNERSHIP, make_ownership_rows(libraries))
    assert (
        collect_sorted_rows(
            cooccurrence.top_cooccurring_games(ownership_df, 5, games_per_part=16)
        )
        == expected
    )


def test_cooccurrence_is_exact_for_library_too_large_to_self_join(spark):
    large_library_df = spark.range(30_000).selectExpr(
        "0L AS profile_id", "id AS game_id"
    )
    small_library_df = spark.createDataFrame(
        [(1, 500), (1, 29_999)], large_library_df.schema
    )
    top_games_df = cooccurrence.top_cooccurring_games(
        large_library_df.union(small_library_df), 2
    )
    assert collect_sorted_rows(top_games_df.filter("game_id IN (0, 7, 500)")) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (7, 1, 0, 1),
        (7, 2, 1, 1),
        (500, 1, 29_999, 2),
        (500, 2, 0, 1),
    ]


def test_similar_libraries_finds_clusters_of_exact_and_near_duplicates(spark):
    rng = random.Random(3)
    catalogue = [game * 1000 for game in range(1, 300)]
    libraries = {
        profile: {0, *rng.sample(catalogue, rng.randrange(8, 20))}
        for profile in range(60)
    }
    libraries |= {100 + profile: set(catalogue[:12]) for profile in range(15)}
    libraries |= {
        200 + profile: {*catalogue[:12], catalogue[20 + profile]}
        for profile in range(15)
    }
    libraries |= {300 + profile: set(catalogue[:9]) for profile in range(3)}
    libraries |= {
        400: set(catalogue),
        401: set(catalogue[10:]),
        402: set(catalogue[100:]),
    }
    libraries |= {500: set(catalogue[50:62]), 501: set(catalogue[50:65])}
    eligible_profiles = sorted(
        profile for profile, games in libraries.items() if len(games) >= 10
    )
    overlaps = [
        (
            a,
            b,
            len(libraries[a] & libraries[b]),
            len(libraries[a] & libraries[b]) / len(libraries[a] | libraries[b]),
        )
        for a, b in combinations(eligible_profiles, 2)
    ]
    expected = [overlap for overlap in overlaps if overlap[3] >= 0.8]
    assert (500, 501, 12, 0.8) in expected

    ownership_df = make_df(spark, OWNERSHIP, make_ownership_rows(libraries))
    assert (
        collect_sorted_rows(find_similar_libraries(ownership_df, tile_size=4))
        == expected
    )


def test_recall_is_high_for_pairs_at_similarity_threshold(spark):
    rng, libraries = random.Random(4), {}
    for pair in range(1000):
        games = rng.sample(range(5000), 15)
        libraries |= {2 * pair: games, 2 * pair + 1: games[:12]}
    assert (
        find_similar_libraries(
            make_df(spark, OWNERSHIP, make_ownership_rows(libraries))
        ).count()
        >= 990
    )


@pytest.mark.parametrize("size", [100, 1000])
def test_near_duplicates_become_candidates_at_most_once_per_band(
    spark, monkeypatch, size
):
    rng = random.Random(5)
    find_candidates = similarity._meetings
    captured = []
    libraries = {
        n: [*rng.sample(range(size), size - 2), size + n, 9 * size + n]
        for n in range(200)
    }
    monkeypatch.setattr(
        similarity,
        "_meetings",
        lambda *args: captured.append(find_candidates(*args)) or captured[0],
    )
    assert (
        find_similar_libraries(
            make_df(spark, OWNERSHIP, make_ownership_rows(libraries))
        ).count()
        == 19_900
    )
    assert captured[0].count() <= compute_num_bands(0.8) * 19_900


def test_lower_thresholds_require_more_bands():
    assert compute_num_bands(1.0) < compute_num_bands(0.8) < compute_num_bands(0.6)
    with pytest.raises(ValueError):
        compute_num_bands(0)


def measure_peak_memory(batches):
    """Return the peak bytes allocated by Python and NumPy while generating the batches."""
    tracemalloc.start()
    try:
        assert sum(map(len, batches))
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_stripe_counting_memory_does_not_grow_with_library_count():
    def generate_ownership_batches(num_rows):
        for start in range(0, num_rows, 10_000):
            indices = np.arange(start, start + 10_000)
            zeros = np.zeros(len(indices), np.int8)
            game_columns = {
                "game_id": indices % 50,
                "mark": zeros,
                "counted": zeros == 0,
            }
            yield pa.record_batch(
                {"profile_id": indices // 4, "part": zeros, **game_columns}
            )

    small_peak, large_peak = (
        measure_peak_memory(stripes.count(generate_ownership_batches(n)))
        for n in (1_000_000, 3_000_000)
    )
    assert large_peak < 1.2 * small_peak


def test_merging_stripes_does_not_copy_a_whole_batch():
    stripe = {
        "others": np.arange(1000).tobytes(),
        "marks": bytes(1000),
        "counts": np.ones(1000, np.int32).tobytes(),
    }
    rows = [{"game_id": i // 20, **stripe} for i in range(2000)]
    batch = pa.RecordBatch.from_pylist(rows, stripes.STRIPE_SCHEMA)
    leaders = pa.schema({"game_id": pa.int64(), "mark": pa.int8()}).empty_table()
    assert measure_peak_memory(stripes.merge(leaders, 5, [batch])) < batch.nbytes / 4
