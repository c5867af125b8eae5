SELECT
    session_id, account_id,
    dense_rank() OVER (ORDER BY account_id) AS profile_id,
    parse_time, first_seen, account_level, games_count, library_value, inventory_value,
    library_value + inventory_value AS total_value,
    parsed_at
FROM {{landed_snapshots}}
JOIN (
    SELECT session_id, min(parse_time) AS parse_time FROM account_inputs GROUP BY session_id
) USING (session_id)
