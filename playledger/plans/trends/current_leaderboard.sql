WITH standings AS (
    SELECT
        profile_id, nickname, coalesce(nullif(country, ''), 'Неизвестно') AS country,
        session_id, value AS total_value
    FROM {{timed_snapshots}}
    JOIN profiles ON profiles.id = profile_id
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY profile_id ORDER BY parse_time DESC, session_id DESC
    ) = 1
)
SELECT
    *,
    rank() OVER (ORDER BY total_value DESC) AS overall_rank,
    rank() OVER (PARTITION BY country ORDER BY total_value DESC) AS country_rank,
    (sum(total_value) OVER (ORDER BY total_value DESC))::DOUBLE
        / nullif(sum(total_value) OVER (), 0) AS value_share_above
FROM standings
