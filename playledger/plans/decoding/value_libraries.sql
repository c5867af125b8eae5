WITH answers AS (
    SELECT
        session_id, input_pos,
        json_type(doc, '$.response') <> 'OBJECT' AS malformed,
        json_type(doc, '$.response.game_count') AS kind,
        try_cast(json_extract_string(doc, '$.response.game_count') AS INTEGER) AS reported,
        json_array_length(doc, '$.response.games') AS listed
    FROM {{latest_answers}}
    WHERE endpoint = 'games'
)
SELECT DISTINCT
    session_id, input_pos,
    CASE
        WHEN malformed OR kind = 'NULL' THEN NULL
        WHEN kind IN ('UBIGINT', 'BIGINT') THEN coalesce(reported, 0)
        ELSE 0
    END AS games_count,
    (CASE WHEN malformed THEN NULL ELSE coalesce(listed, 0) * 10 END)::DECIMAL(14, 2)
        AS library_value,
    coalesce(malformed, false) AS bad_payload
FROM account_inputs
LEFT JOIN answers USING (session_id, input_pos)
