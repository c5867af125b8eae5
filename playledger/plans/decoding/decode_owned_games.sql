SELECT
    session_id, input_pos, entry_no, app_id, game_name,
    try_cast(playtime_forever AS INTEGER) AS playtime_forever,
    try_cast(playtime_2weeks AS INTEGER) AS playtime_2weeks
FROM {{listed_games}}
