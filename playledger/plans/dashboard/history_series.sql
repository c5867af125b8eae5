SELECT
    profile_id, session_id,
    unnest(
        ['account_level', 'games_count', 'library_value', 'inventory_value', 'total_value']
    ) AS metric,
    parse_time,
    unnest(
        [account_level, games_count, library_value, inventory_value, total_value]::DECIMAL(12, 2)[]
    ) AS value
FROM {{publish_profile_histories}}
