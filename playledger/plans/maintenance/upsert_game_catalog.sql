WITH sighted AS (
    SELECT
        app_id,
        last(game_name ORDER BY fetched_at, session_id, input_pos, entry_no) AS newest_name,
        min(fetched_at) AS first_sighted
    FROM {{listed_games}}
    WHERE app_id IS NOT NULL AND length(game_name) <= 500
    GROUP BY app_id
), used_ids AS (
    SELECT id FROM games UNION SELECT game_id FROM profile_games UNION SELECT 0
)
SELECT
    app_id,
    coalesce(
        games.id,
        (SELECT max(id) FROM used_ids) + row_number() OVER (PARTITION BY games.id ORDER BY app_id)
    ) AS id,
    coalesce(newest_name, games.game_name) AS game_name,
    CASE WHEN games.id IS NULL THEN first_sighted ELSE created_at END AS created_at,
    CASE
        WHEN games.id IS NULL THEN 'inserted'
        WHEN newest_name <> games.game_name THEN 'renamed'
        ELSE 'kept'
    END AS action
FROM games FULL JOIN sighted USING (app_id)
