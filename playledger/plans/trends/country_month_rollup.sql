WITH labelled AS (
    SELECT
        strftime(parse_time, '%Y-%m') AS period,
        coalesce(nullif(country, ''), 'Неизвестно') AS place,
        profile_id, s.account_level, value
    FROM {{timed_snapshots}} AS s
    JOIN profiles ON profiles.id = profile_id
)
SELECT
    ['month_country', 'month', 'country', 'total'][grouping(period, place) + 1] AS grain,
    coalesce(period, 'all') AS month_label,
    coalesce(place, 'all') AS country,
    count(*) AS snapshots,
    count(DISTINCT profile_id) AS profiles,
    avg(account_level) AS avg_level,
    avg(value)::DOUBLE AS avg_value,
    max(value) AS max_value
FROM labelled
GROUP BY CUBE (period, place)
HAVING count(*) > 0
