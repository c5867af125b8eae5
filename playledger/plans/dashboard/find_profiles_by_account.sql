WITH visits AS (
    SELECT
        profile_id,
        count(*) AS snapshots,
        last(session_id ORDER BY parse_time, session_id, s.id)
            FILTER (parse_time IS NOT NULL) AS last_session_id,
        last(library_value + inventory_value ORDER BY parse_time, session_id, s.id)
            FILTER (parse_time IS NOT NULL) AS total_value
    FROM profile_snapshots AS s
    JOIN parse_sessions ON parse_sessions.id = session_id
    GROUP BY profile_id
)
SELECT
    account_id, id IS NOT NULL AS found, id AS profile_id,
    nickname, country, account_level, first_seen, last_updated,
    CASE WHEN id IS NOT NULL THEN coalesce(snapshots, 0) END AS snapshots,
    last_session_id, total_value
FROM (SELECT DISTINCT account_id FROM staged_observations WHERE account_id IS NOT NULL)
LEFT JOIN profiles USING (account_id)
LEFT JOIN visits ON visits.profile_id = id
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY id) = 1
