-- The session summary with each run's place among the newest and its figures as text.
SELECT
    *,
    row_number() OVER (ORDER BY parse_time DESC NULLS FIRST, session_id DESC)::INTEGER AS position,
    printf('%.1f', avg_level::DOUBLE) AS level_text,
    format('${:,.2f}', grand_total_value::DOUBLE) AS value_text
FROM {{session_summary}}
