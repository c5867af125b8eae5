WITH attempts AS (
    SELECT DISTINCT
        session_id, input_pos, endpoint, fetched_at,
        CASE
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN 'good'
            ELSE 'bad_body'
        END AS verdict
    FROM api_responses
), calls AS (
    SELECT
        session_id, endpoint,
        count(*) AS tries,
        count(*) FILTER (verdict <> 'good') AS bad_tries,
        last(verdict ORDER BY fetched_at) AS ending
    FROM attempts
    GROUP BY session_id, endpoint, input_pos
)
SELECT
    session_id, endpoint,
    count(*) AS calls,
    sum(tries)::BIGINT AS attempts,
    count(*) FILTER (ending = 'good') AS good,
    count(*) FILTER (ending = 'no_answer') AS no_answer,
    count(*) FILTER (ending = 'rate_limited') AS rate_limited,
    count(*) FILTER (ending = 'http_error') AS http_error,
    count(*) FILTER (ending = 'bad_body') AS bad_body,
    count(*) FILTER (ending = 'good' AND bad_tries > 0) AS recovered
FROM calls
GROUP BY session_id, endpoint
