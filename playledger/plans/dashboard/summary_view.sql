-- The summary with the counters as wide as the store keeps them.
SELECT
    id AS session_id, parse_time, parse_time::DATE AS parse_date, parse_time_display,
    total_profiles::BIGINT AS total_profiles,
    successful_profiles::BIGINT AS successful_profiles,
    failed_profiles::BIGINT AS failed_profiles,
    status,
    coalesce(countries_count, 0) AS countries_count,
    coalesce(total_games, 0) AS total_games,
    coalesce(avg_level, 0) AS avg_level,
    coalesce(total_library_value, 0) AS total_library_value,
    coalesce(total_inventory_value, 0) AS total_inventory_value,
    coalesce(grand_total_value, 0) AS grand_total_value
FROM parse_sessions
LEFT JOIN {{snapshot_figures}} AS figures ON figures.session_id = id
