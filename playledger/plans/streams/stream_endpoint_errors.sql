SELECT
    time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start,
    endpoint,
    count(*) AS attempts,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (http_status = 429) AS rate_limited,
    attempts >= 5 AND 2 * failures >= attempts AS outage
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY window_start, endpoint
