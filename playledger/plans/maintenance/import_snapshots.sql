WITH accepted AS (
    SELECT
        session_id, profile_id,
        coalesce(account_level, 0)::INTEGER AS account_level,
        coalesce(games_count, 0)::INTEGER AS games_count,
        round(coalesce(library_value, 0), 2)::DECIMAL(10, 2) AS library_value,
        round(coalesce(inventory_value, 0), 2)::DECIMAL(10, 2) AS inventory_value,
        coalesce(parsed_at, parse_time) AS parsed_at,
        coalesce(line.status, 'success') AS status,
        error_message
    FROM snapshot_imports AS line
    JOIN parse_sessions ON id = session_id
    WHERE line_no NOT IN (SELECT line_no FROM {{validate_imports}})
    QUALIFY row_number() OVER (PARTITION BY session_id, profile_id ORDER BY line_no DESC) = 1
), merged AS (
    SELECT accepted.*, CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM accepted LEFT JOIN profile_snapshots USING (session_id, profile_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (id), 'kept' AS action
    FROM profile_snapshots ANTI JOIN accepted USING (session_id, profile_id)
)
SELECT
    session_id, profile_id, account_level, games_count, library_value, inventory_value,
    library_value + inventory_value AS total_value,
    parsed_at, status, error_message, action
FROM merged
