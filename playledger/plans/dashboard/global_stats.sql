SELECT
    (SELECT count(*) FROM profiles) AS total_profiles,
    (SELECT count(*) FROM parse_sessions) AS total_sessions,
    count(*) AS total_snapshots,
    (SELECT max(parse_time) FROM parse_sessions) AS last_parse,
    sum(games_count)::BIGINT AS total_games,
    sum(library_value + inventory_value)::DECIMAL(24, 2) AS total_value
FROM profile_snapshots
