SELECT
    id, false AS opened, parse_time, parse_time::DATE AS parse_date, parse_time_display,
    timestamp_str,
    total_profiles::INTEGER AS total_profiles,
    successful_profiles::INTEGER AS successful_profiles,
    failed_profiles::INTEGER AS failed_profiles,
    status
FROM parse_sessions
UNION ALL
SELECT
    session_id, true, min(parse_time), min(parse_time)::DATE,
    strftime(min(parse_time), '%d.%m.%Y %H:%M:%S'), strftime(min(parse_time), '%Y%m%d_%H%M%S'),
    0, 0, 0, 'pending'
FROM account_inputs
WHERE session_id NOT IN (SELECT id FROM parse_sessions)
GROUP BY session_id
