WITH answers AS (
    SELECT
        session_id, input_pos, true AS usable, json_extract(doc, '$.response.players[0]') AS player
    FROM {{latest_answers}}
    WHERE endpoint = 'player' AND http_status = 200
        AND json_array_length(doc, '$.response.players') > 0
), judged AS (
    SELECT
        *,
        'https://community.example/profiles/' || account_id AS own_page,
        CASE
            WHEN usable IS NULL THEN 'placeholder'
            WHEN json_type(player) = 'OBJECT' AND len(json_keys(player)) > 0 THEN 'found'
            ELSE 'empty_player'
        END AS outcome
    FROM {{resolve_accounts}}
    LEFT JOIN answers USING (session_id, input_pos)
    WHERE account_id IS NOT NULL
)
SELECT
    session_id, input_pos, account_id, outcome,
    CASE
        WHEN outcome = 'placeholder' THEN 'User_' || right(account_id, 8)
        WHEN json_type(player, '$.personaname') IN ('VARCHAR', 'NULL') THEN player ->> 'personaname'
        WHEN outcome = 'found' THEN 'Неизвестно'
    END AS nickname,
    CASE
        WHEN outcome = 'placeholder' THEN 'Unknown'
        WHEN json_type(player, '$.loccountrycode') IN ('VARCHAR', 'NULL')
            THEN player ->> 'loccountrycode'
        WHEN outcome = 'found' THEN 'Неизвестно'
    END AS country,
    CASE
        WHEN json_type(player, '$.avatarfull') IN ('VARCHAR', 'NULL') THEN player ->> 'avatarfull'
        WHEN outcome <> 'empty_player' THEN ''
    END AS avatar_url,
    CASE
        WHEN json_type(player, '$.profileurl') IN ('VARCHAR', 'NULL') THEN player ->> 'profileurl'
        WHEN outcome <> 'empty_player' THEN own_page
    END AS profile_url
FROM judged
