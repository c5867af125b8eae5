SELECT
    s.id, session_id, profile_id, parse_time::DATE AS parse_date, account_id,
    s.account_level, games_count, library_value, inventory_value,
    library_value + inventory_value AS total_value,
    parsed_at, s.status, error_message
FROM profile_snapshots AS s
LEFT JOIN parse_sessions ON parse_sessions.id = session_id
LEFT JOIN profiles ON profiles.id = profile_id
