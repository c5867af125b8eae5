SELECT
    session_id, input_pos, endpoint,
    count(DISTINCT fetched_at) AS attempts,
    max(fetched_at) AS fetched_at,
    last(http_status ORDER BY fetched_at) AS http_status,
    last(strlen(body) ORDER BY fetched_at) AS body_bytes
FROM api_responses
WHERE endpoint IN ('vanity', 'player', 'level', 'games', 'inventory')
GROUP BY session_id, input_pos, endpoint
