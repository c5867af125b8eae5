SELECT
    session_id, account_id,
    count(DISTINCT input_pos) AS positions,
    count(DISTINCT account_input) AS spellings,
    min(input_pos) AS first_pos,
    max(input_pos) AS last_pos
FROM {{resolve_accounts}}
JOIN account_inputs USING (session_id, input_pos)
WHERE account_id IS NOT NULL
GROUP BY session_id, account_id
HAVING positions > 1
