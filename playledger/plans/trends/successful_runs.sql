-- The successful sessions that have a time, numbered in time order.
SELECT id AS session_id, parse_time, row_number() OVER (ORDER BY parse_time, id) AS run_no
FROM parse_sessions
WHERE status = 'success' AND parse_time IS NOT NULL
