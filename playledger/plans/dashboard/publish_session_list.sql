WITH texts AS (
    SELECT
        *,
        format(
            '✅ {}/{} | 💰 ',
            coalesce(successful_profiles::VARCHAR, 'None'),
            coalesce(total_profiles::VARCHAR, 'None')
        ) AS counters,
        format('${:,}', round_even(grand_total_value::DOUBLE, 0)::BIGINT) AS dollars
    FROM {{displayed_sessions}}
)
SELECT
    position, session_id, parse_time, status, grand_total_value,
    coalesce(parse_time_display, 'None') || ' | ' || counters || dollars AS label,
    CASE WHEN position <= 5 THEN counters || value_text END AS digest
FROM texts
WHERE position <= 50
