WITH cohorts AS (
    SELECT
        id AS profile_id,
        date_trunc('month', first_seen)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', first_seen)) AS cohort_size
    FROM profiles
), month_ends AS (
    SELECT profile_id, month_start, last(value ORDER BY parse_time, session_id) AS value
    FROM {{timed_snapshots}}
    WHERE value IS NOT NULL
    GROUP BY profile_id, month_start
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
    cohort_size,
    count(*) AS profiles_seen,
    count(*) / cohort_size AS seen_share,
    sum(value)::DECIMAL(24, 2) AS total_value
FROM cohorts JOIN month_ends USING (profile_id)
WHERE month_start >= cohort_month
GROUP BY cohort_month, month_start, cohort_size
