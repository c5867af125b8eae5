WITH readings AS (
    SELECT
        profile_id, session_id, parse_time,
        unnest(['account_level', 'games_count', 'library_value', 'inventory_value']) AS metric,
        unnest(
            [account_level, games_count, library_value, inventory_value]::DECIMAL(12, 2)[]
        ) AS new_value
    FROM {{timed_snapshots}}
)
SELECT
    profile_id, session_id, metric, parse_time,
    lag(session_id) OVER history AS previous_session_id,
    lag(new_value) OVER history AS old_value,
    new_value
FROM readings
WINDOW history AS (PARTITION BY profile_id, metric ORDER BY parse_time, session_id)
QUALIFY previous_session_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
