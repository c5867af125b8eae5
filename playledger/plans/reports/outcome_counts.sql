SELECT
    session_id,
    count(DISTINCT input_pos) AS total_profiles,
    count(DISTINCT input_pos) FILTER (success) AS successful_profiles,
    count(DISTINCT input_pos) FILTER (NOT success) AS failed_profiles,
    CASE WHEN bool_or(success) THEN 'success' ELSE 'failed' END AS status,
    max(parsed_at) AS updated_at
FROM staged_observations
GROUP BY session_id
