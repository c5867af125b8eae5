WITH counted AS (
    SELECT *, (SELECT count(*) FROM profile_snapshots WHERE session_id = run.id) AS snapshots
    FROM parse_sessions AS run
)
SELECT
    id AS session_id, snapshots, successful_profiles - snapshots AS surplus,
    CASE
        WHEN status = 'pending' THEN 'unfinished'
        WHEN status IS NULL OR total_profiles IS NULL OR successful_profiles IS NULL
            OR failed_profiles IS NULL THEN 'incomplete'
        WHEN successful_profiles::BIGINT + failed_profiles <> total_profiles THEN 'bad_sum'
        WHEN status <> if(successful_profiles > 0, 'success', 'failed') THEN 'bad_status'
        WHEN surplus < 0 THEN 'extra_snapshots'
        WHEN surplus > 0 THEN 'fewer_snapshots'
        ELSE 'ok'
    END AS finding
FROM counted
