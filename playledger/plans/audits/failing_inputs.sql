WITH per_run AS (
    SELECT
        coalesce(account_input, '') AS entry, session_id,
        bool_or(success) AS succeeded,
        max(parsed_at) AS ended,
        last(error_code ORDER BY input_pos) AS error_code
    FROM staged_observations
    GROUP BY entry, session_id
), marked AS (
    SELECT
        *,
        bool_or(succeeded) OVER (PARTITION BY entry ORDER BY ended DESC, session_id DESC) AS healed
    FROM per_run
)
SELECT
    entry AS account_input,
    count(*) AS sessions,
    count(*) FILTER (NOT succeeded) AS failed_sessions,
    count(*) FILTER (NOT healed) AS streak,
    last(error_code ORDER BY ended, session_id) AS last_error
FROM marked
GROUP BY entry
HAVING streak >= 2
