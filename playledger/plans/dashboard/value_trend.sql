SELECT session_id, parse_time, grand_total_value
FROM {{recent_sessions}}
ORDER BY parse_time NULLS FIRST, session_id
