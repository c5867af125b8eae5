SELECT DISTINCT
    session_id, input_pos,
    CASE WHEN success THEN 'success' ELSE 'failure' END AS route,
    account_input,
    CASE WHEN success THEN account_id END AS account_id,
    CASE WHEN NOT success THEN error_code END AS error_code
FROM staged_observations
