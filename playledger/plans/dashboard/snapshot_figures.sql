-- The summary figures of each session_id that has a snapshot. The mean is rounded in integers.
SELECT
    session_id,
    count(*) AS snapshots,
    count(DISTINCT country) AS countries_count,
    coalesce(sum(games_count), 0)::BIGINT AS total_games,
    coalesce(
        (200 * abs(sum(s.account_level)) + count(s.account_level))
            // nullif(2 * count(s.account_level), 0) * sign(sum(s.account_level)) * 0.01,
        0
    )::DECIMAL(12, 2) AS avg_level,
    coalesce(sum(library_value), 0)::DECIMAL(24, 2) AS total_library_value,
    coalesce(sum(inventory_value), 0)::DECIMAL(24, 2) AS total_inventory_value,
    coalesce(sum(library_value + inventory_value), 0)::DECIMAL(24, 2) AS grand_total_value
FROM profile_snapshots AS s
LEFT JOIN profiles ON profiles.id = profile_id
GROUP BY session_id
