SELECT * FROM {{summary_view}}
ORDER BY parse_time DESC NULLS FIRST, session_id DESC
LIMIT 100
