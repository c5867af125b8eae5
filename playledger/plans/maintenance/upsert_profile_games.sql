WITH sighted AS (
    SELECT
        account_id, app_id,
        coalesce(try_cast(playtime_forever AS INTEGER), 0) AS forever,
        coalesce(try_cast(playtime_2weeks AS INTEGER), 0) AS recently,
        min(fetched_at) OVER (PARTITION BY account_id, app_id) AS first_sighted
    FROM {{listed_games}}
    JOIN {{resolve_accounts}} USING (session_id, input_pos)
    WHERE app_id IS NOT NULL AND account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, app_id
        ORDER BY fetched_at DESC, session_id DESC, input_pos DESC, entry_no DESC
    ) = 1
), stored AS (
    SELECT account_id, app_id, profile_games.*
    FROM profile_games
    JOIN profiles ON profiles.id = profile_id
    JOIN games ON games.id = game_id
)
SELECT
    account_id, app_id,
    coalesce(forever, playtime_forever) AS playtime_forever,
    coalesce(recently, playtime_2weeks) AS playtime_2weeks,
    CASE WHEN game_id IS NULL THEN first_sighted ELSE first_seen END AS first_seen,
    last_played,
    CASE
        WHEN game_id IS NULL THEN 'inserted' WHEN forever IS NULL THEN 'kept' ELSE 'updated'
    END AS action
FROM stored FULL JOIN sighted USING (account_id, app_id)
