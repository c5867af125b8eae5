SELECT
    session_id,
    count(*) AS accounts,
    coalesce(sum(games_count), 0)::BIGINT AS total_games,
    coalesce(sum(account_level), 0)::BIGINT AS total_level,
    total_level / accounts AS average_level,
    (coalesce(sum(library_value), 0) + coalesce(sum(inventory_value), 0))::DECIMAL(24, 2)
        AS total_value
FROM (SELECT DISTINCT * FROM staged_observations WHERE success)
GROUP BY session_id
