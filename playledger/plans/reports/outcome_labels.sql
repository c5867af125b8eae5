SELECT
    session_id, input_pos,
    row_number() OVER (PARTITION BY session_id ORDER BY success DESC, input_pos) AS line_no,
    CASE
        WHEN success THEN '✅ ' || coalesce(nickname, 'None')
            || ' (Level: ' || coalesce(account_level::VARCHAR, 'None') || ')'
        ELSE '❌ ' || coalesce(left(account_input, 50), 'None')
            || '...: ' || coalesce(error_code, 'None')
    END AS label
FROM (SELECT DISTINCT * FROM staged_observations)
