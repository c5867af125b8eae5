WITH stored AS (
    SELECT session_id, account_id
    FROM profile_snapshots LEFT JOIN profiles ON profiles.id = profile_id
), added AS (
    SELECT session_id FROM {{landed_snapshots}} ANTI JOIN stored USING (session_id, account_id)
)
SELECT
    id AS session_id,
    run.session_id IS NOT NULL AS resumed,
    coalesce(run.status, pending.status) AS status,
    coalesce(run.total_profiles, pending.total_profiles) AS total_profiles,
    coalesce(run.successful_profiles, pending.successful_profiles) AS successful_profiles,
    coalesce(run.failed_profiles, pending.failed_profiles) AS failed_profiles,
    (SELECT count(*) FROM stored WHERE stored.session_id = id) AS snapshots_before,
    (SELECT count(*) FROM stored WHERE stored.session_id = id)
        + (SELECT count(*) FROM added WHERE added.session_id = id) AS snapshots_after
FROM parse_sessions AS pending
LEFT JOIN {{landed_run_counts}} AS run ON run.session_id = id
WHERE pending.status = 'pending'
