WITH newest AS (
    SELECT session_id FROM {{successful_runs}} ORDER BY run_no DESC LIMIT 1
), baseline AS (
    SELECT session_id
    FROM {{successful_runs}}
    ANTI JOIN newest USING (session_id)
    LEFT JOIN profile_snapshots USING (session_id)
    GROUP BY session_id
    ORDER BY count(id) DESC, session_id DESC
    LIMIT 1
), earlier AS (
    SELECT * FROM profile_snapshots SEMI JOIN baseline USING (session_id)
), later AS (
    SELECT * FROM profile_snapshots SEMI JOIN newest USING (session_id)
)
SELECT
    profile_id,
    (FROM baseline) AS before_session_id,
    (FROM newest) AS after_session_id,
    CASE
        WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'kept'
    END AS change,
    (earlier.library_value + earlier.inventory_value)::DECIMAL(12, 2) AS value_before,
    (later.library_value + later.inventory_value)::DECIMAL(12, 2) AS value_after,
    later.account_level::BIGINT - earlier.account_level AS level_delta,
    later.games_count::BIGINT - earlier.games_count AS games_delta,
    (later.library_value - earlier.library_value)::DECIMAL(12, 2) AS library_delta,
    (later.inventory_value - earlier.inventory_value)::DECIMAL(12, 2) AS inventory_delta,
    (value_after - value_before)::DECIMAL(12, 2) AS value_delta
FROM earlier FULL JOIN later USING (profile_id)
WHERE EXISTS (FROM baseline)
