WITH states AS (
    SELECT
        account_id, nickname, country, avatar_url, account_level, profile_url,
        parsed_at AS first_seen, parsed_at AS last_updated, session_id, input_pos
    FROM {{storable_observations}}
    UNION ALL BY NAME
    SELECT * FROM profiles
), winners AS (
    SELECT
        *,
        max(id) OVER account AS stored_id,
        min(first_seen) OVER account AS earliest,
        max(last_updated) OVER account AS latest
    FROM states
    WINDOW account AS (PARTITION BY account_id)
    QUALIFY row_number() OVER (
        PARTITION BY account_id
        ORDER BY last_updated DESC NULLS LAST, session_id DESC NULLS LAST, input_pos DESC
    ) = 1
), used_ids AS (
    SELECT id FROM profiles
    UNION SELECT profile_id FROM profile_snapshots
    UNION SELECT profile_id FROM profile_games
    UNION SELECT 0
)
SELECT
    account_id,
    coalesce(
        stored_id,
        (SELECT max(id) FROM used_ids)
            + row_number() OVER (PARTITION BY stored_id ORDER BY account_id)
    ) AS id,
    nickname, country, avatar_url, account_level, profile_url,
    earliest AS first_seen, latest AS last_updated,
    CASE
        WHEN stored_id IS NULL THEN 'inserted' WHEN session_id IS NULL THEN 'kept' ELSE 'updated'
    END AS action
FROM winners
