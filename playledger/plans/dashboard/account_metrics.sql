SELECT
    session_id, profile_id,
    unnest(['library_value', 'inventory_value', 'games_count']) AS metric,
    nickname,
    unnest([library_value, inventory_value, games_count]::DECIMAL(12, 2)[]) AS value
FROM profile_snapshots
JOIN profiles ON profiles.id = profile_id
