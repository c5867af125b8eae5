WITH moves AS (
    SELECT
        month_start, profile_id,
        first(value ORDER BY parse_time, session_id) AS start_value,
        last(value ORDER BY parse_time, session_id) AS end_value,
        end_value - start_value AS value_change
    FROM {{timed_snapshots}}
    WHERE value IS NOT NULL AND NOT placeholder
    GROUP BY month_start, profile_id
)
SELECT
    month_start,
    CASE WHEN value_change > 0 THEN 'up' ELSE 'down' END AS direction,
    row_number() OVER (
        PARTITION BY month_start, value_change > 0 ORDER BY abs(value_change) DESC, profile_id
    )::INTEGER AS position,
    profile_id, nickname, start_value, end_value, value_change
FROM moves LEFT JOIN profiles ON id = profile_id
WHERE value_change <> 0
QUALIFY position <= 20
