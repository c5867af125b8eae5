-- The last success of each landed run and account, with the account's first success in any run.
SELECT *, min(parsed_at) OVER (PARTITION BY account_id) AS first_seen
FROM {{build_observations}}
WHERE success
QUALIFY row_number() OVER (PARTITION BY session_id, account_id ORDER BY input_pos DESC) = 1
