WITH incoming(table_name, session_id, member, place) AS (
    SELECT 'snapshot_imports', session_id, profile_id::VARCHAR, line_no FROM snapshot_imports
    UNION ALL
    SELECT 'staged_observations', session_id, account_id, input_pos
    FROM staged_observations WHERE success
)
SELECT
    table_name, session_id, member,
    count(*) AS row_count, count(DISTINCT place) AS distinct_rows, max(place) AS last_position
FROM incoming
WHERE session_id IS NOT NULL AND member IS NOT NULL
GROUP BY table_name, session_id, member
HAVING count(*) > 1
