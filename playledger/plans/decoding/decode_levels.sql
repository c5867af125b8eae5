WITH answers AS (
    SELECT
        session_id, input_pos,
        json_type(doc, '$.response.player_level') AS kind,
        try_cast(json_extract_string(doc, '$.response.player_level') AS INTEGER) AS level
    FROM {{latest_answers}}
    WHERE endpoint = 'level'
        AND (kind = 'NULL' OR kind IN ('UBIGINT', 'BIGINT') AND level IS NOT NULL)
)
SELECT DISTINCT
    session_id, input_pos,
    CASE WHEN kind IS NULL THEN 10 ELSE level END AS account_level,
    kind IS NULL AS defaulted
FROM account_inputs
LEFT JOIN answers USING (session_id, input_pos)
