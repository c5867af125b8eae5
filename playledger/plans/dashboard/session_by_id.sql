SELECT * FROM {{summary_view}}
WHERE session_id = (SELECT max(id) FROM parse_sessions WHERE status = 'success')
