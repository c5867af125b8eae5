"""Test trends, histories and audits on a small dataset with hand-computed expected results.

Profile 1 appears in every session and has an outage in the third. Profile 2 is missing from the
second session. Profile 3 appears only in the last. Session IDs are not in chronological order.
"""

from datetime import date

import pytest

from playledger.operators import histories, libraries, monitoring, summaries, trends
from playledger.schemas import (
    DELETE_REQUESTS,
    GAMES,
    MEASURES,
    OBSERVATIONS,
    OWNERSHIP,
    PROFILES,
    SESSIONS,
    SNAPSHOTS,
)
from tests.builders import day, make_df
from tests.comparison import collect_sorted_rows

DAY_OF_RUN = {40: 1, 10: 2, 30: 4, 20: 5}
# (session_id, profile_id): level, game count, library value, inventory value
SNAPSHOT_HISTORY = {
    (40, 1): (5, 1, 10, 0),
    (10, 1): (5, 2, 20, 0),
    (30, 1): (10, 0, 0, 0),
    (20, 1): (6, 5, 50, 0),
    (40, 2): (9, 9, 90, 10),
    (30, 2): (9, 9, 90, 5),
    (20, 3): (1, 4, 40, 10),
}


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        {"id": session_id, "parse_time": day(n), "status": "success"}
        for session_id, n in DAY_OF_RUN.items()
    ]
    return make_df(spark, SESSIONS, rows)


@pytest.fixture(scope="module")
def snapshots(spark):
    rows = [
        {
            "id": session_id + profile_id,
            "session_id": session_id,
            "profile_id": profile_id,
            "status": "success",
        }
        | dict(zip(MEASURES, measures))
        for (session_id, profile_id), measures in SNAPSHOT_HISTORY.items()
    ]
    return make_df(spark, SNAPSHOTS, rows)


@pytest.fixture(scope="module")
def profiles(spark):
    countries = {1: "DE", 2: "DE", 3: "", 4: "FR"}
    rows = [
        {"id": n, "account_id": str(n), "country": country}
        for n, country in countries.items()
    ]
    return make_df(spark, PROFILES, rows)


def test_turnover_reconciles_with_trend_deltas(sessions, snapshots):
    assert collect_sorted_rows(
        trends.compute_session_turnover(sessions, snapshots)
    ) == [
        (10, 40, 0, 1, 1, 0, 100, 10),
        (20, 30, 1, 1, 1, 50, 95, 50),
        (30, 10, 1, 0, 1, 95, 0, -20),
    ]


def test_portfolio_forward_fills_missed_sessions_and_idle_days(sessions, snapshots):
    assert collect_sorted_rows(trends.compute_daily_portfolio(snapshots, sessions)) == [
        (date(2024, 1, 1), 2, 2, 10, 110),
        (date(2024, 1, 2), 2, 1, 11, 120),
        (date(2024, 1, 3), 2, 0, 11, 120),
        (date(2024, 1, 4), 2, 2, 9, 95),
        (date(2024, 1, 5), 3, 2, 18, 195),
    ]


def test_leaderboard_ties_share_a_rank(sessions, snapshots, profiles):
    leaderboard_df = trends.build_leaderboard(profiles, snapshots, sessions).drop(
        "nickname"
    )
    assert collect_sorted_rows(leaderboard_df) == [
        (1, "DE", 20, 50, 2, 2, 1.0),
        (2, "DE", 30, 95, 1, 1, 95 / 195),
        (3, "Неизвестно", 20, 50, 2, 1, 1.0),
    ]


def test_outage_is_forward_filled_and_excluded_from_forecast(sessions, snapshots):
    assert collect_sorted_rows(
        histories.forward_fill_placeholders(snapshots, sessions)
    ) == [(1, 30, 10, 5, 2, 20, 0)]
    forecast_df = histories.forecast_values(snapshots, sessions)
    assert collect_sorted_rows(forecast_df) == [
        (1, 3, day(5), pytest.approx(10), pytest.approx(350))
    ]


def test_coverage_counts_streaks_gaps_and_staleness(sessions, snapshots, profiles):
    coverage_df = histories.coverage(
        profiles, snapshots, sessions, stale_after_hours=24
    )
    assert collect_sorted_rows(coverage_df) == [
        (1, 4, 4, 0, day(5), 0, False),
        (2, 2, 1, 1, day(4), 1, False),
        (3, 1, 1, 0, day(5), 0, False),
        (4, 0, 0, 0, None, None, True),
    ]


def test_profile_totals_include_profiles_without_snapshots(
    sessions, snapshots, profiles
):
    totals_df = summaries.compute_profile_totals(sessions, snapshots, profiles)
    assert collect_sorted_rows(
        totals_df, "profile_id", "snapshots", "total_value", "last_parse"
    ) == [
        (1, 4, 80, day(5)),
        (2, 2, 195, day(4)),
        (3, 1, 50, day(5)),
        (4, 0, 0, None),
    ]


def test_refresh_reuses_stored_summary_for_unaffected_sessions(
    spark, sessions, snapshots, profiles
):
    summary_df = summaries.session_summary(sessions, snapshots, profiles)
    negated_df = summary_df.withColumn("total_games", -summary_df.total_games)
    delete_requests_df = make_df(
        spark, DELETE_REQUESTS, [{"profile_id": 2}, {"session_id": 30}]
    )
    refreshed_df = summaries.refresh_summary(
        negated_df, sessions, snapshots, profiles, delete_requests_df
    )
    actual = collect_sorted_rows(refreshed_df, "session_id", "refreshed", "total_games")
    assert actual == [(10, False, -2), (20, False, -9), (40, True, 1)]


def test_any_success_in_a_session_resets_failure_streak(spark):
    # One string per session, with one letter per input position: s = success, f = failure.
    outcomes = {
        "healed": ["f", "f", "fs"],
        "broken": ["f", "s", "f", "ff"],
        None: ["f"],
        "": ["", "f"],
    }
    rows = []
    for account_input, session_outcomes in outcomes.items():
        for session_id, codes in enumerate(session_outcomes):
            for code in codes:
                key = {
                    "session_id": session_id,
                    "input_pos": len(rows),
                    "account_input": account_input,
                }
                result = {"success": code == "s", "error_code": f"error {len(rows)}"}
                rows.append({**key, **result, "parsed_at": day(session_id)})
    failing_df = monitoring.find_failing_inputs(make_df(spark, OBSERVATIONS, rows * 2))
    assert collect_sorted_rows(failing_df) == [
        ("", 2, 2, 2, "error 10"),
        ("broken", 4, 3, 2, "error 8"),
    ]


def test_playtime_deltas_ignore_drops_and_recoveries(spark):
    readings = [(1, 100), (1, 90), (2, 130), (8, 0), (9, 130), (15, 120), (16, 135)]
    playtime_df = spark.createDataFrame(
        [("a", 7, day(n), n, 1, minutes) for n, minutes in readings],
        [
            "account_id",
            "app_id",
            "fetched_at",
            "session_id",
            "input_pos",
            "playtime_forever",
        ],
    )
    deltas = collect_sorted_rows(libraries.weekly_playtime_deltas(playtime_df))
    assert deltas == [(7, date(2024, 1, 1), 30, 1), (7, date(2024, 1, 15), 5, 1)]


def test_medians_are_exact_across_buckets(spark):
    playtimes = {1: [1, 1, 10**6, 10**9], 2: [0, None, 5, 70_000, 70_000], 3: [0]}
    rows = [
        {"profile_id": profile_id, "game_id": game_id, "playtime_forever": minutes}
        for game_id, game_playtimes in playtimes.items()
        for profile_id, minutes in enumerate(game_playtimes)
    ]
    games_df = make_df(spark, GAMES, [{"id": game_id} for game_id in playtimes])
    popularity_df = libraries.game_popularity(games_df, make_df(spark, OWNERSHIP, rows))
    assert collect_sorted_rows(
        popularity_df, "game_id", "median_minutes", "owner_rank"
    ) == [
        (1, 500_000.5, 2),
        (2, 70_000, 1),
        (3, None, 3),
    ]
