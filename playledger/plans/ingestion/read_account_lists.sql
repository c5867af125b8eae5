SELECT
    session_id, input_pos,
    row_number() OVER (PARTITION BY session_id ORDER BY input_pos) AS list_no,
    parse_time, account_input, count(*) AS copies
FROM account_inputs
GROUP BY session_id, input_pos, parse_time, account_input
