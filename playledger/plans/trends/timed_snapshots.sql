-- The snapshots of stored sessions that have a time.
SELECT
    s.*, parse_time,
    date_trunc('month', parse_time)::DATE AS month_start,
    library_value + inventory_value AS value,
    coalesce(
        account_level = 10 AND games_count = 0 AND library_value = 0 AND inventory_value = 0, false
    ) AS placeholder
FROM profile_snapshots AS s
JOIN parse_sessions ON parse_sessions.id = session_id
WHERE parse_time IS NOT NULL
