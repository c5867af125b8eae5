WITH valued AS (
    SELECT *, parse_time::DATE AS day FROM {{timed_snapshots}} WHERE value IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS as_of_date
    FROM valued
), standings AS (
    SELECT *
    FROM calendar JOIN valued ON day <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, profile_id ORDER BY parse_time DESC, session_id DESC
    ) = 1
)
SELECT
    as_of_date,
    count(*) AS profiles,
    count(*) FILTER (day = as_of_date) AS refreshed,
    sum(coalesce(games_count, 0))::BIGINT AS total_games,
    sum(value)::DECIMAL(24, 2) AS total_value
FROM standings
GROUP BY as_of_date
