WITH updates AS (
    SELECT * FROM {{storable_observations}}
    QUALIFY row_number() OVER (PARTITION BY session_id, account_id ORDER BY input_pos DESC) = 1
), stored AS (
    SELECT account_id, profile_snapshots.*
    FROM profile_snapshots JOIN profiles ON profiles.id = profile_id
)
SELECT
    session_id, account_id,
    coalesce(
        stored.id,
        (SELECT greatest(max(id), 0) FROM profile_snapshots)
            + row_number() OVER (PARTITION BY stored.id ORDER BY session_id, merged.id)
    ) AS id,
    updates.account_level, updates.games_count,
    updates.library_value::DECIMAL(10, 2) AS library_value,
    updates.inventory_value::DECIMAL(10, 2) AS inventory_value,
    updates.parsed_at, 'success' AS status, NULL AS error_message,
    CASE WHEN stored.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM updates
JOIN {{upsert_profiles}} AS merged USING (account_id)
LEFT JOIN stored USING (session_id, account_id)
UNION ALL BY NAME
SELECT * EXCLUDE (profile_id), 'kept' AS action
FROM stored ANTI JOIN updates USING (session_id, account_id)
