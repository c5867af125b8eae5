SELECT
    session_id, profile_id,
    row_number() OVER (
        PARTITION BY session_id
        ORDER BY library_value + inventory_value DESC NULLS FIRST, account_id
    ) AS position,
    p.* EXCLUDE (id),
    s.account_level AS snapshot_level, games_count, library_value, inventory_value,
    library_value + inventory_value AS total_value,
    parsed_at, status AS snapshot_status, error_message
FROM profile_snapshots AS s
JOIN profiles AS p ON p.id = profile_id
