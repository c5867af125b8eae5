WITH points AS (
    SELECT
        profile_id, parse_time, value::DOUBLE AS value,
        (epoch_us(parse_time) - epoch_us(max(parse_time) OVER (PARTITION BY profile_id)))
            / 86400e6 AS days
    FROM {{timed_snapshots}}
    WHERE value IS NOT NULL AND NOT placeholder
)
SELECT
    profile_id,
    count(*) AS snapshots,
    max(parse_time) AS last_time,
    regr_slope(value, days) AS slope_per_day,
    regr_intercept(value, days) + 30 * slope_per_day AS forecast_value
FROM points
GROUP BY profile_id
HAVING count(DISTINCT parse_time) >= 3
