-- The start and the counters of each landed run.
SELECT
    session_id,
    min(parse_time) AS started,
    count(*) AS total_profiles,
    count(*) FILTER (success) AS successful_profiles,
    count(*) FILTER (NOT success) AS failed_profiles,
    CASE WHEN bool_or(success) THEN 'success' ELSE 'failed' END AS status
FROM {{build_observations}}
JOIN (SELECT DISTINCT * FROM account_inputs) USING (session_id, input_pos)
GROUP BY session_id
