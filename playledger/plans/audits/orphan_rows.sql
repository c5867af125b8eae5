WITH orphans(child_table, child_column, missing_id) AS (
    SELECT 'profile_snapshots', 'session_id', session_id
    FROM profile_snapshots WHERE session_id NOT IN (SELECT id FROM parse_sessions)
    UNION ALL
    SELECT 'profile_snapshots', 'profile_id', profile_id
    FROM profile_snapshots WHERE profile_id NOT IN (SELECT id FROM profiles)
    UNION ALL
    SELECT 'profile_games', 'profile_id', profile_id
    FROM profile_games WHERE profile_id NOT IN (SELECT id FROM profiles)
    UNION ALL
    SELECT 'profile_games', 'game_id', game_id
    FROM profile_games WHERE game_id NOT IN (SELECT id FROM games)
)
SELECT *, count(*) AS orphan_rows FROM orphans GROUP BY ALL
