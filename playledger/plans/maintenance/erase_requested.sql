WITH stored(table_name, session_id, profile_id, game_id) AS (
    SELECT 'parse_sessions', id, NULL, NULL FROM parse_sessions
    UNION ALL SELECT 'profiles', NULL, id, NULL FROM profiles
    UNION ALL SELECT 'games', NULL, NULL, id FROM games
    UNION ALL SELECT 'profile_snapshots', session_id, profile_id, NULL FROM profile_snapshots
    UNION ALL SELECT 'profile_games', NULL, profile_id, game_id FROM profile_games
), judged AS (
    SELECT
        table_name,
        coalesce(
            session_id IN (SELECT session_id FROM delete_requests)
            OR profile_id IN (SELECT profile_id FROM delete_requests)
            OR game_id IN (SELECT game_id FROM delete_requests),
            false
        ) AS requested
    FROM stored
)
SELECT table_name, count(*) FILTER (NOT requested) AS kept, count(*) FILTER (requested) AS removed
FROM (
    VALUES ('parse_sessions'), ('profiles'), ('games'), ('profile_snapshots'), ('profile_games')
) AS all_tables(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
