SELECT
    id,
    session_id IS NOT NULL AS closed,
    coalesce(counts.total_profiles, stored.total_profiles) AS total_profiles,
    coalesce(counts.successful_profiles, stored.successful_profiles) AS successful_profiles,
    coalesce(counts.failed_profiles, stored.failed_profiles) AS failed_profiles,
    coalesce(counts.status, stored.status) AS status,
    coalesce(counts.updated_at, stored.updated_at) AS updated_at
FROM parse_sessions AS stored
LEFT JOIN {{outcome_counts}} AS counts ON session_id = id
