SELECT
    id AS game_id, app_id, game_name,
    count(profile_id) AS owners,
    count(*) FILTER (playtime_forever > 0) AS players,
    count(*) FILTER (playtime_2weeks > 0) AS recent_players,
    coalesce(sum(playtime_forever) FILTER (playtime_forever > 0), 0)::BIGINT AS total_minutes,
    median(playtime_forever::DOUBLE) FILTER (playtime_forever > 0) AS median_minutes,
    rank() OVER (ORDER BY count(profile_id) DESC) AS owner_rank
FROM games LEFT JOIN profile_games ON profile_games.game_id = id
GROUP BY id, app_id, game_name
