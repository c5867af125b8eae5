WITH expected AS (
    SELECT DISTINCT *, unnest(['games', 'inventory', 'level', 'player']) AS endpoint
    FROM account_inputs
)
SELECT session_id, input_pos, account_input, string_agg(endpoint, ',' ORDER BY endpoint) AS missing
FROM expected
WHERE NOT EXISTS (
    FROM api_responses AS answer
    WHERE answer.session_id = expected.session_id
        AND answer.input_pos = expected.input_pos
        AND answer.endpoint = expected.endpoint
        AND http_status IS NOT NULL
        AND fetched_at BETWEEN parse_time AND parse_time + INTERVAL 48 HOURS
)
GROUP BY session_id, input_pos, account_input
