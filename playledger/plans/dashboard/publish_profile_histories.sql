SELECT
    profile_id,
    row_number() OVER (
        PARTITION BY profile_id ORDER BY parse_time DESC NULLS FIRST, session_id DESC
    )::INTEGER AS position,
    s.id AS snapshot_id, session_id, parse_time, parse_time_display,
    account_level, games_count, library_value, inventory_value,
    library_value + inventory_value AS total_value,
    parsed_at, s.status, error_message
FROM profile_snapshots AS s
JOIN parse_sessions ON parse_sessions.id = session_id
QUALIFY position <= 50
