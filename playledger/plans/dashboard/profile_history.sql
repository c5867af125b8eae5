SELECT
    position, profile_id, session_id, parse_time, parse_time_display,
    account_level, games_count, library_value, inventory_value, total_value
FROM {{publish_profile_histories}}
WHERE profile_id = (
    SELECT profile_id FROM profile_snapshots GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
