WITH entries AS (
    SELECT DISTINCT
        session_id, input_pos, account_input,
        nullif(
            regexp_extract(account_input, 'community\.example/(profiles|id)/([A-Za-z0-9_]+)', 2), ''
        ) AS linked
    FROM account_inputs
)
SELECT
    session_id, input_pos,
    CASE
        WHEN regexp_full_match(account_input, '\p{Nd}{17}\n?') THEN 'bare_id'
        WHEN regexp_full_match(linked, '[0-9]+') THEN 'url_id'
        WHEN linked IS NOT NULL THEN 'vanity'
        ELSE 'pass_through'
    END AS kind,
    coalesce(linked, account_input) AS token
FROM entries
