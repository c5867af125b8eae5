WITH lines AS (
    SELECT DISTINCT
        *,
        round(coalesce(library_value, 0), 2) AS library,
        round(coalesce(inventory_value, 0), 2) AS inventory
    FROM snapshot_imports
), checked AS (
    SELECT
        line_no,
        unnest([
            CASE WHEN session_id IS NULL THEN 'missing_session'
                WHEN session_id NOT IN (SELECT id FROM parse_sessions) THEN 'unknown_session' END,
            CASE WHEN profile_id IS NULL THEN 'missing_profile'
                WHEN profile_id NOT IN (SELECT id FROM profiles) THEN 'unknown_profile' END,
            CASE WHEN account_level NOT BETWEEN -2147483648 AND 2147483647 THEN 'level_range' END,
            CASE WHEN games_count NOT BETWEEN -2147483648 AND 2147483647 THEN 'count_range' END,
            CASE WHEN abs(library) >= 100000000 THEN 'library_range' END,
            CASE WHEN abs(inventory) >= 100000000 THEN 'inventory_range' END,
            CASE WHEN abs(library + inventory) >= 100000000 THEN 'total_range' END,
            CASE WHEN status NOT IN ('success', 'failed', 'pending') THEN 'bad_status' END
        ]) AS reason,
        session_id, profile_id
    FROM lines
)
SELECT * FROM checked WHERE reason IS NOT NULL
