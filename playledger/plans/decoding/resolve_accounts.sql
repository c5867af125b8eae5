WITH answers AS (
    SELECT session_id, input_pos, json_extract_string(doc, '$.response.accountid') AS found
    FROM {{latest_answers}}
    WHERE endpoint = 'vanity'
        AND json_type(doc, '$.response.success') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
        AND try_cast(json_extract_string(doc, '$.response.success') AS DOUBLE) = 1
        AND json_type(doc, '$.response.accountid') = 'VARCHAR'
)
SELECT
    session_id, input_pos,
    CASE WHEN kind = 'vanity' THEN token END AS vanity_name,
    nullif(CASE WHEN kind = 'vanity' THEN found ELSE token END, '') AS account_id
FROM {{classify_accounts}}
LEFT JOIN answers USING (session_id, input_pos)
