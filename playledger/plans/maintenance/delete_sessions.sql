SELECT
    coalesce(parse_sessions.id, s.session_id) AS session_id,
    parse_sessions.id IS NOT NULL AS stored,
    count(s.id) AS snapshots,
    coalesce(sum(library_value + inventory_value), 0)::DECIMAL(24, 2) AS total_value
FROM parse_sessions
FULL JOIN profile_snapshots AS s ON s.session_id = parse_sessions.id
ANTI JOIN delete_requests AS r ON r.session_id = coalesce(parse_sessions.id, s.session_id)
GROUP BY 1, 2
