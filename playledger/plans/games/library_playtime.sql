WITH owned AS (
    SELECT profile_id, app_id, game_name, greatest(coalesce(playtime_forever, 0), 0) AS minutes
    FROM profile_games JOIN games ON id = game_id
)
SELECT
    id AS profile_id,
    count(app_id) AS owned_games,
    coalesce(sum(minutes), 0)::BIGINT AS total_minutes,
    (10 * count(*) FILTER (minutes = 0))::DECIMAL(14, 2) AS unplayed_value,
    first(app_id ORDER BY minutes DESC, app_id) FILTER (minutes > 0) AS top_app_id,
    first(game_name ORDER BY minutes DESC, app_id) FILTER (minutes > 0) AS top_game_name,
    max(minutes) / nullif(total_minutes, 0) AS top_share
FROM profiles LEFT JOIN owned ON owned.profile_id = id
GROUP BY id
