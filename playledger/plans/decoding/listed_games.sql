-- Every element of the latest game list of each input, with numbers as 64-bit integers.
WITH elements AS (
    SELECT
        session_id, input_pos, fetched_at,
        unnest(json_extract(doc, '$.response.games[*]')) AS game,
        generate_subscripts(json_extract(doc, '$.response.games[*]'), 1)::INTEGER AS entry_no
    FROM {{latest_answers}}
    WHERE endpoint = 'games' AND json_type(doc, '$.response.games') = 'ARRAY'
)
SELECT
    session_id, input_pos, fetched_at, entry_no,
    CASE WHEN json_type(game, '$.appid') IN ('UBIGINT', 'BIGINT')
        THEN try_cast(game ->> 'appid' AS BIGINT) END AS app_id,
    CASE WHEN json_type(game, '$.name') = 'VARCHAR' THEN game ->> 'name' END AS game_name,
    CASE WHEN json_type(game, '$.playtime_forever') IN ('UBIGINT', 'BIGINT')
        THEN try_cast(game ->> 'playtime_forever' AS BIGINT) END AS playtime_forever,
    CASE WHEN json_type(game, '$.playtime_2weeks') IN ('UBIGINT', 'BIGINT')
        THEN try_cast(game ->> 'playtime_2weeks' AS BIGINT) END AS playtime_2weeks
FROM elements
