WITH remaining AS (
    SELECT id AS profile_id, 'profile' AS kind FROM profiles
    UNION ALL
    SELECT profile_id, 'snapshot' FROM profile_snapshots
    UNION ALL
    SELECT profile_id, 'game' FROM profile_games ANTI JOIN delete_requests USING (game_id)
)
SELECT
    profile_id,
    bool_or(kind = 'profile') AS stored,
    count(*) FILTER (kind = 'snapshot') AS snapshots,
    count(*) FILTER (kind = 'game') AS owned_games
FROM remaining ANTI JOIN delete_requests USING (profile_id)
GROUP BY profile_id
