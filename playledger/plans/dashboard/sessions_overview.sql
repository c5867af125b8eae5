SELECT
    position, session_id, parse_time, parse_time_display,
    total_profiles, successful_profiles, failed_profiles, total_games,
    level_text, value_text, grand_total_value
FROM {{displayed_sessions}}
WHERE position <= 100
