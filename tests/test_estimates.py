"""Test sketches against their error bounds, and models against held-out or synthetic data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.models import anomalies, levels, recommendations, segments
from playledger.operators import sketches
from playledger.plans.estimates import jobs
from playledger.schemas import MEASURES, OWNERSHIP, PROFILES, SESSIONS, SNAPSHOTS
from playledger.sources.store import TableReader
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import append_parquet_files, day, make_df, make_ownership_rows
from tests.comparison import data_dir, connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def sample(spark):
    return TableReader(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return TableReader(
        spark,
        append_parquet_files(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=6)
        ),
    )


def query(tables, sql):
    return collect_sorted_rows(
        connect_duckdb(tables.location).sql(sql).to_arrow_table()
    )


def test_small_tracked_profile_counts_are_exact_on_edge_cases(spark, awkward):
    exact_sql = """
        WITH visits AS (SELECT parsed_at::DATE AS day, profile_id FROM profile_snapshots)
        SELECT day, count(*), count(DISTINCT profile_id), (
            SELECT count(DISTINCT profile_id) FROM visits AS other
            WHERE visits.day - other.day BETWEEN 0 AND 29
        )
        FROM visits WHERE day IS NOT NULL GROUP BY day
    """
    assert collect_sorted_rows(
        jobs.approx_tracked_profiles(spark, awkward.location)
    ) == query(awkward, exact_sql)


@pytest.mark.parametrize(
    "job, usable",
    [
        (jobs.segment_profiles, "account_level >= 0 AND games_count >= 0"),
        (jobs.estimate_levels, "games_count > 0"),
    ],
)
def test_models_use_latest_valid_snapshot_on_edge_cases(spark, awkward, job, usable):
    latest_sql = f"""
        SELECT profile_id, last(id ORDER BY parsed_at, id) FROM profile_snapshots
        WHERE {usable} AND inventory_value >= 0 AND parsed_at IS NOT NULL GROUP BY profile_id
    """
    rows = collect_sorted_rows(job(spark, awkward.location))
    assert [row[:2] for row in rows] == query(awkward, latest_sql)
    assert all(0 <= row[-1] < math.inf for row in rows)


def test_distinct_profile_estimates_are_within_five_percent(spark):
    visits_df = spark.range(300_000).select(
        F.timestamp_seconds(F.col("id") % 20 * 3 * 86_400).alias("parsed_at"),
        (F.xxhash64("id") % (1 + F.pow(F.col("id") % 20, 4).cast("bigint"))).alias(
            "profile_id"
        ),
    )
    profiles_by_date = defaultdict(set)
    for parsed_at, profile_id in collect_sorted_rows(visits_df.distinct()):
        profiles_by_date[parsed_at.date()].add(profile_id)
    estimates = collect_sorted_rows(
        sketches.estimate_distinct_profiles(
            sketches.build_daily_visit_sketches(visits_df)
        )
    )
    assert [row[:2] for row in estimates] == [
        (date, 15_000) for date in sorted(profiles_by_date)
    ]
    for date, _, daily_estimate, rolling_estimate in estimates:
        window_profiles = set().union(
            *(
                profiles_by_date[other]
                for other in profiles_by_date
                if 0 <= (date - other).days < 30
            )
        )
        assert daily_estimate == pytest.approx(len(profiles_by_date[date]), rel=0.05)
        assert rolling_estimate == pytest.approx(len(window_profiles), rel=0.05)


def test_quantiles_are_observed_values_within_rank_error_bound(spark, sample, awkward):
    large_session_df = spark.range(100_000).select(
        F.lit(-1).alias("session_id"),
        (F.xxhash64("id") % 10**9 / 100).alias("library_value"),
    )
    snapshots_df = sample.snapshots.union(awkward.snapshots).union(
        SNAPSHOTS.conform(large_session_df)
    )
    values = defaultdict(list)
    totals_df = snapshots_df.selectExpr(
        "session_id", "library_value + inventory_value AS value"
    )
    for session_id, value in collect_sorted_rows(totals_df.dropna()):
        values[session_id].append(value)
    quantiles = collect_sorted_rows(sketches.estimate_value_quantiles(snapshots_df))
    assert len(quantiles) == 4 * len(values)
    for session_id, percentile, count, value in quantiles:
        lower_rank = bisect_left(values[session_id], value)
        upper_rank = bisect_right(values[session_id], value)
        assert count == len(values[session_id]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.005) * count
        assert upper_rank >= (percentile / 100 - 0.005) * count


def assert_frequent_games(estimates, exact_counts):
    total = sum(exact_counts.values())
    frequent_games = {
        game for game, count in exact_counts.items() if count >= 0.005 * total
    }
    assert frequent_games and frequent_games <= {game for game, _, _ in estimates}
    for game, mentions, total_mentions in estimates:
        assert total_mentions == total and exact_counts[game] >= 0.004 * total
        assert 0 <= mentions - exact_counts[game] <= 0.001 * total


def test_finds_frequent_games_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = F.col("id")
    app_id = (
        F.when(row_id % 200 == 1, -1)
        .when(row_id % 260 == 3, -2)
        .when(row_id % 2 == 0, F.floor(F.log2(row_id + 1)))
        .otherwise(row_id + 100)
    )
    mentions_df = spark.range(400_000).select(app_id.alias("app_id"))
    exact_counts = dict(collect_sorted_rows(mentions_df.groupBy("app_id").count()))
    assert_frequent_games(
        collect_sorted_rows(sketches.estimate_frequent_games(mentions_df)), exact_counts
    )


def test_frequent_games_count_every_attempt_in_sample(spark, sample):
    mentions_sql = """
        SELECT unnest(json_extract(body, '$.response.games[*].appid'))::BIGINT
        FROM api_responses WHERE endpoint = 'games' AND json_valid(body)
    """
    exact_counts = Counter(game for (game,) in query(sample, mentions_sql))
    assert_frequent_games(
        collect_sorted_rows(jobs.approx_frequent_games(spark, sample.location)),
        exact_counts,
    )


def test_segments_explain_most_variance(spark, sample):
    segments_df = jobs.segment_profiles(spark, sample.location)
    features_df = sample.snapshots.selectExpr("id AS snapshot_id", *segments.FEATURES)
    rows = collect_sorted_rows(
        segments_df.join(features_df, "snapshot_id"), "segment", *segments.FEATURES
    )
    assert len({row[1:] for row in rows}) == len(
        set(rows)
    ), "equal points share a segment"
    matrix = np.array(rows, dtype=float)
    labels, points = matrix[:, 0], np.log1p(matrix[:, 1:])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(6))
    inertia = sum(
        points[labels == n].var(axis=0).sum() * sum(labels == n) for n in range(6)
    )
    assert inertia <= 0.3 * (points**2).sum()


def test_six_synthetic_clusters_are_recovered_and_numbered_in_ascending_order(spark):
    rng = random.Random(1)
    rows = [
        {"id": profile_id, "profile_id": profile_id, "parsed_at": day(1)}
        | {
            name: round(8 ** (profile_id % 6 + 1) * rng.uniform(0.8, 1.2))
            for name in MEASURES
        }
        for profile_id in range(120)
    ]
    segments_df = segments.segment_profiles(make_df(spark, SNAPSHOTS, rows))
    assert collect_sorted_rows(segments_df) == [
        (profile_id, profile_id, profile_id % 6) for profile_id in range(120)
    ]


def test_identical_profiles_form_one_segment(spark):
    base_row = dict.fromkeys(MEASURES, 3) | {"session_id": 1, "parsed_at": day(1)}
    rows = [
        {"id": snapshot_id, "profile_id": snapshot_id // 2, **base_row}
        for snapshot_id in range(6)
    ]
    segments_df = segments.segment_profiles(make_df(spark, SNAPSHOTS, rows))
    assert collect_sorted_rows(segments_df) == [(0, 1, 0), (1, 3, 0), (2, 5, 0)]


def test_level_estimates_beat_median_baseline_without_label_leakage(sample):
    columns = ["profile_id", "known_level", "estimated_level"]
    labeled_rows = collect_sorted_rows(
        levels.estimate_levels(sample.snapshots).dropna(), *columns
    )
    median_level = median(level for _, level, _ in labeled_rows)
    mae = mean(abs(level - estimate) for _, level, estimate in labeled_rows)
    assert mae <= 0.75 * mean(abs(level - median_level) for _, level, _ in labeled_rows)

    profile_id, _, estimate = labeled_rows[0]
    is_target = F.col("profile_id") == profile_id
    perturbed_level = F.when(is_target, 1_000_000).otherwise(F.col("account_level"))
    refit_df = levels.estimate_levels(
        sample.snapshots.withColumn("account_level", perturbed_level)
    )
    assert collect_sorted_rows(refit_df.filter(is_target), *columns) == [
        (profile_id, 1_000_000, pytest.approx(estimate))
    ]


def test_learns_synthetic_relationship_and_imputes_unknown_levels(spark):
    unknown_levels = {50: None, 100: 10, 150: -1}
    rows = [
        {
            "id": games,
            "profile_id": games,
            "parsed_at": day(1),
            "inventory_value": games % 3,
        }
        | {"games_count": games, "account_level": unknown_levels.get(games, 3 * games)}
        for games in range(5, 400)
    ]
    estimates_df = levels.estimate_levels(make_df(spark, SNAPSHOTS, rows)).filter(
        "known_level IS NULL"
    )
    expected = [(games, pytest.approx(3 * games, rel=0.05)) for games in unknown_levels]
    assert (
        collect_sorted_rows(estimates_df, "profile_id", "estimated_level") == expected
    )


def test_level_estimate_uses_fallback_without_training_data(spark):
    row = dict.fromkeys(MEASURES, 3) | {"id": 1, "profile_id": 1, "parsed_at": day(1)}
    estimates_df = levels.estimate_levels(make_df(spark, SNAPSHOTS, [row]))
    assert collect_sorted_rows(estimates_df) == [(1, 1, 3, pytest.approx(10))]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample):
    training_games, held_out = defaultdict(list), {}
    ordered_df = sample.ownership.orderBy(F.asc_nulls_first("first_seen"), "game_id")
    for profile_id, game in ordered_df.select("profile_id", "game_id").collect():
        training_games[profile_id].append(game)
    for profile_id, games in training_games.items():
        held_out[profile_id] = games.pop() if len(games) >= 5 else None
    owner_counts = Counter(game for games in training_games.values() for game in games)
    popular_games = sorted(owner_counts, key=lambda game: (-owner_counts[game], game))

    recs_by_profile = defaultdict(list)
    for profile_id, *rec in collect_sorted_rows(
        jobs.recommend_games(spark, sample.location)
    ):
        recs_by_profile[profile_id].append(rec)
    hits = baseline_hits = 0
    for profile_id, owned in training_games.items():
        positions, games, scores, held_out_ids = zip(*recs_by_profile[profile_id])
        assert positions == tuple(range(1, 11)) and set(held_out_ids) == {
            held_out[profile_id]
        }
        assert list(scores) == sorted(scores, reverse=True)
        assert (
            len({game for game in games if game in owner_counts and game not in owned})
            == 10
        )
        hits += held_out[profile_id] in games
        baseline_hits += (
            held_out[profile_id]
            in [game for game in popular_games if game not in owned][:10]
        )
    assert hits >= 1.2 * baseline_hits


def test_recommendations_recover_synthetic_preferences(spark):
    rng = random.Random(1)
    owned = {
        n: rng.sample(range(n % 10 * 12, (n % 10 + 1) * 12), 6) for n in range(300)
    }
    rows = [
        row | {"first_seen": rng.choice([None, day(1), day(2)])}
        for row in make_ownership_rows(owned)
    ]
    recs_df = recommendations.recommend_with_hold_out(make_df(spark, OWNERSHIP, rows))
    assert recs_df.filter("game_id = hidden_game_id").count() == len(owned)


def test_returns_fewer_recommendations_only_when_catalog_is_exhausted(spark):
    ownership_df = make_df(
        spark, OWNERSHIP, make_ownership_rows({1: range(300), 2: [0, 1], 3: [500]})
    )
    counts_df = recommendations.recommend(ownership_df).groupBy("profile_id").count()
    assert collect_sorted_rows(counts_df) == [(1, 1), (2, 10), (3, 10)]


@pytest.mark.parametrize(
    "planted",
    [
        {0: (1, 1, 0.02), 1: (0.2, 0.1, 1), 2: (6, 9, 1)},
        {0: (1, 1, 0), 1: (1, 0, 1), 2: (6, 9, 1)},
    ],
    ids=["most", "all"],
)
def test_injected_anomalies_rank_above_outages(spark, planted):
    """`planted` maps profile IDs to (level, games, inventory) multipliers applied from session 5 on."""
    rng, rows = random.Random(1), []
    # Fallback values that simulate failed API calls, keyed by (profile_id, session_id).
    failed_calls = {
        (3, 5): {"account_level": 10, "games_count": 0, "inventory_value": 0},
        (4, 8): {"inventory_value": 0},
        **{(5, session_id): {"games_count": 0} for session_id in range(3, 7)},
    }
    for profile_id in range(200):
        level, games, inventory = rng.randrange(20, 60), rng.randrange(30, 90), 300
        for session_id in range(1, 9):
            level, games = level + rng.randrange(2), games + rng.randrange(3)
            inventory += rng.choice([-5, 0, 5])
            factors = (
                planted[profile_id]
                if session_id >= 5 and profile_id in planted
                else (1, 1, 1)
            )
            observed = [
                int(value * factor)
                for value, factor in zip((level, games, inventory), factors)
            ]
            measures = dict(zip(MEASURES, [*observed[:2], 0, observed[2]]))
            key = {
                "id": len(rows),
                "session_id": session_id,
                "profile_id": profile_id,
                "status": "success",
            }
            rows.append(key | measures | failed_calls.get((profile_id, session_id), {}))
    ranked_df = anomalies.rank_anomalous_profiles(
        make_df(spark, SNAPSHOTS, rows),
        make_df(
            spark,
            SESSIONS,
            [
                {"id": session_id, "parse_time": day(session_id)}
                for session_id in range(1, 9)
            ],
        ),
        make_df(spark, PROFILES, [{"id": n, "account_id": str(n)} for n in range(200)]),
    )
    ranking = collect_sorted_rows(ranked_df, "position", "profile_id", "suspicion")
    assert [row[0] for row in ranking] == list(range(1, 201))
    assert sorted(row[1:] for row in ranking[:3]) == [
        (0, "hijacked"),
        (1, "sold"),
        (2, "farmed"),
    ]
