SELECT
    session_id, profile_id, account_id, nickname, country, profile_url,
    s.account_level, games_count, library_value, inventory_value,
    library_value + inventory_value AS total_value,
    parsed_at, status, error_message
FROM profile_snapshots AS s
JOIN profiles ON profiles.id = profile_id
