-- Over plain tables, which come with neither failed inputs nor reports.
SELECT
    coalesce(run.id, session_id) AS session_id,
    run.id IS NOT NULL AS stored,
    count(session_id) AS snapshots,
    coalesce(sum(library_value + inventory_value), 0)::DECIMAL(24, 2) AS total_value,
    0::BIGINT AS failed_inputs,
    false AS has_report
FROM parse_sessions AS run
FULL JOIN profile_snapshots ON session_id = run.id
GROUP BY 1, 2
