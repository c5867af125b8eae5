WITH readings AS (
    SELECT account_id, app_id, fetched_at, session_id, input_pos, max(playtime_forever) AS played
    FROM {{listed_games}}
    JOIN {{resolve_accounts}} USING (session_id, input_pos)
    WHERE account_id IS NOT NULL AND app_id IS NOT NULL AND playtime_forever IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT
        *,
        played - max(played) OVER (
            PARTITION BY account_id, app_id ORDER BY fetched_at, session_id, input_pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gain
    FROM readings
)
SELECT
    app_id,
    date_trunc('week', fetched_at)::DATE AS week_start,
    sum(gain)::BIGINT AS minutes,
    count(DISTINCT account_id) AS players
FROM gains
WHERE gain > 0
GROUP BY ALL
