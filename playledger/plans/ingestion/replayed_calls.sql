-- The recorded answer to each row of `calls`, which the including query defines.
WITH timed AS (
    SELECT
        session_id, input_pos, calls.endpoint, parse_time, http_status, body,
        greatest(latency_ms, 0) AS latency_ms,
        if(calls.endpoint = 'games', 15000, 10000) AS limit_ms
    FROM calls
    JOIN (SELECT session_id, min(parse_time) AS parse_time FROM account_inputs GROUP BY ALL)
        USING (session_id)
    LEFT JOIN platform_recordings AS recording
        ON recording.endpoint = calls.endpoint AND lookup_key = subject AND recorded_at <= parse_time
    QUALIFY row_number() OVER (
        PARTITION BY session_id, input_pos, calls.endpoint
        ORDER BY recorded_at DESC, recording_id DESC
    ) = 1
)
SELECT
    session_id, input_pos, endpoint,
    if(latency_ms <= limit_ms, http_status, NULL) AS http_status,
    if(latency_ms <= limit_ms, body, NULL) AS body,
    parse_time + to_milliseconds(least(latency_ms, limit_ms)) AS fetched_at
FROM timed
