-- What fetching `account_inputs` from the recordings lands.
WITH lookups AS (
    WITH calls AS (
        SELECT session_id, input_pos, 'vanity' AS endpoint, token AS subject
        FROM {{classify_accounts}} WHERE kind = 'vanity'
    )
    FROM {{replayed_calls}}
), resolved AS (
    WITH api_responses AS (FROM lookups) FROM {{resolve_accounts}}
), account_answers AS (
    WITH calls AS (
        SELECT
            session_id, input_pos,
            unnest(['player', 'level', 'games', 'inventory']) AS endpoint, account_id AS subject
        FROM resolved WHERE account_id IS NOT NULL
    )
    FROM {{replayed_calls}}
)
FROM lookups UNION ALL FROM account_answers
