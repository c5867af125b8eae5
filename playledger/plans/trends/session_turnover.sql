WITH runs AS (
    SELECT *, lag(session_id) OVER (ORDER BY run_no) AS previous_session_id FROM {{successful_runs}}
), present AS (
    SELECT run_no, profile_id, coalesce(library_value + inventory_value, 0) AS now
    FROM profile_snapshots JOIN runs USING (session_id)
), pairs AS (
    SELECT *
    FROM present
    FULL JOIN (SELECT run_no + 1 AS run_no, profile_id, now AS was FROM present)
        USING (run_no, profile_id)
)
SELECT
    session_id, previous_session_id,
    count(now) FILTER (was IS NULL) AS added,
    count(was) FILTER (now IS NULL) AS removed,
    count(now - was) AS kept,
    coalesce(sum(now) FILTER (was IS NULL), 0)::DECIMAL(24, 2) AS value_added,
    coalesce(sum(was) FILTER (now IS NULL), 0)::DECIMAL(24, 2) AS value_removed,
    coalesce(sum(now - was), 0)::DECIMAL(24, 2) AS value_changed
FROM runs LEFT JOIN pairs USING (run_no)
WHERE run_no > 1
GROUP BY session_id, previous_session_id
