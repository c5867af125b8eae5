WITH landed AS (
    SELECT session_id, account_id, games_count, library_value + inventory_value AS value
    FROM {{landed_snapshots}}
), stored AS (
    SELECT session_id, account_id, games_count, library_value + inventory_value AS value
    FROM profile_snapshots LEFT JOIN profiles ON profiles.id = profile_id
), merged AS (
    SELECT * FROM landed
    UNION ALL
    SELECT * FROM stored ANTI JOIN landed USING (session_id, account_id)
), figures AS (
    SELECT
        session_id, count(*) AS snapshots, count(DISTINCT country) AS countries,
        sum(games_count) AS games, sum(value) AS value
    FROM merged LEFT JOIN {{ingest_runs_stream}} USING (account_id)
    GROUP BY session_id
)
SELECT
    session_id,
    CASE WHEN known.id IS NULL THEN started ELSE known.parse_time END AS parse_time,
    run.total_profiles, run.successful_profiles, run.failed_profiles, run.status,
    coalesce(snapshots, 0) AS snapshots,
    coalesce(countries, 0) AS countries_count,
    coalesce(figures.games, 0)::BIGINT AS total_games,
    coalesce(value, 0)::DECIMAL(24, 2) AS grand_total_value
FROM {{landed_run_counts}} AS run
LEFT JOIN figures USING (session_id)
LEFT JOIN parse_sessions AS known ON known.id = session_id
