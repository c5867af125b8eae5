WITH marked AS (
    SELECT *, EXISTS (FROM delete_requests AS r WHERE r.profile_id = s.profile_id) AS erased
    FROM profile_snapshots AS s
), recomputed AS (
    WITH profile_snapshots AS (SELECT * FROM marked WHERE NOT erased)
    SELECT * FROM {{session_summary}}
)
SELECT
    session_id,
    session_id IN (SELECT session_id FROM marked WHERE erased) AS refreshed,
    countries_count, total_games, avg_level, grand_total_value
FROM recomputed ANTI JOIN delete_requests USING (session_id)
