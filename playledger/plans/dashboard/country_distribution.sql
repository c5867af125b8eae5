SELECT
    session_id,
    coalesce(nullif(country, ''), 'Неизвестно') AS country,
    count(*) AS accounts,
    count(*) / sum(count(*)) OVER (PARTITION BY session_id) AS share
FROM profile_snapshots
JOIN profiles ON profiles.id = profile_id
GROUP BY 1, 2
