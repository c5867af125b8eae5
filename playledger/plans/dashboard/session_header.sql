SELECT
    session_id, parse_time_display, total_profiles, successful_profiles, total_games,
    level_text, value_text
FROM {{displayed_sessions}}
WHERE session_id = (SELECT max(id) FROM parse_sessions WHERE status = 'success')
