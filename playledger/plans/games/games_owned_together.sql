WITH owned AS (
    SELECT profile_id, game_id, count(*) OVER (PARTITION BY game_id) AS owners FROM profile_games
)
SELECT
    one.game_id,
    row_number() OVER (
        PARTITION BY one.game_id ORDER BY count(*) DESC, other.game_id
    )::INTEGER AS position,
    other.game_id AS other_game_id,
    count(*) AS shared_owners,
    count(*) * (SELECT count(DISTINCT profile_id) FROM owned) / (one.owners * other.owners) AS lift
FROM owned AS one
JOIN owned AS other ON other.profile_id = one.profile_id AND other.game_id <> one.game_id
GROUP BY one.game_id, one.owners, other.game_id, other.owners
QUALIFY position <= 10
