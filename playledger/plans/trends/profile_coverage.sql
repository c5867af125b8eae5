WITH runs AS (
    SELECT * FROM {{successful_runs}}
), visits AS (
    SELECT
        profile_id, run_no, parse_time,
        run_no - lag(run_no) OVER history - 1 AS gap,
        run_no - row_number() OVER history AS stretch
    FROM profile_snapshots JOIN runs USING (session_id)
    WINDOW history AS (PARTITION BY profile_id ORDER BY run_no)
), streaks AS (
    SELECT *, count(*) OVER (PARTITION BY profile_id, stretch) AS streak FROM visits
)
SELECT
    id AS profile_id,
    count(run_no) AS sessions_seen,
    coalesce(max(streak), 0) AS longest_streak,
    coalesce(max(gap), 0) AS longest_gap,
    max(parse_time) AS last_seen,
    (SELECT count(*) FROM runs) - max(run_no) AS missed_since,
    coalesce(max(parse_time) + INTERVAL 720 HOURS < (SELECT max(parse_time) FROM runs), true)
        AS stale
FROM profiles LEFT JOIN streaks ON streaks.profile_id = id
GROUP BY id
