WITH counts AS (
    SELECT
        session_id,
        min(staged.parsed_at) AS started,
        count(*) AS total_profiles,
        count(fitting.account_id) AS successful_profiles
    FROM (SELECT DISTINCT * FROM staged_observations) AS staged
    LEFT JOIN {{storable_observations}} AS fitting USING (session_id, input_pos)
    GROUP BY session_id
), merged AS (
    SELECT session_id, country, games_count, library_value + inventory_value AS value
    FROM {{upsert_snapshots}} JOIN {{upsert_profiles}} USING (account_id)
    UNION ALL
    SELECT session_id, NULL, games_count, library_value + inventory_value
    FROM profile_snapshots WHERE profile_id NOT IN (SELECT id FROM profiles)
), figures AS (
    SELECT
        session_id, count(*) AS snapshots, count(DISTINCT country) AS countries,
        sum(games_count) AS games, sum(value) AS value
    FROM merged
    GROUP BY session_id
)
SELECT
    session_id,
    CASE WHEN known.id IS NULL THEN started ELSE known.parse_time END AS parse_time,
    counts.total_profiles, counts.successful_profiles,
    counts.total_profiles - counts.successful_profiles AS failed_profiles,
    CASE WHEN counts.successful_profiles > 0 THEN 'success' ELSE 'failed' END AS status,
    coalesce(snapshots, 0) AS snapshots,
    coalesce(countries, 0) AS countries_count,
    coalesce(figures.games, 0)::BIGINT AS total_games,
    coalesce(value, 0)::DECIMAL(24, 2) AS grand_total_value
FROM counts
LEFT JOIN figures USING (session_id)
LEFT JOIN parse_sessions AS known ON known.id = session_id
