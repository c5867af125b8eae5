WITH answers AS (
    SELECT session_id, input_pos, json_array_length(doc, '$.assets') AS assets
    FROM {{latest_answers}}
    WHERE endpoint = 'inventory' AND http_status = 200 AND json_type(doc, '$.assets') = 'ARRAY'
)
SELECT DISTINCT
    session_id, input_pos,
    assets IS NOT NULL AS usable,
    coalesce(assets, 0)::INTEGER AS asset_count,
    (coalesce(assets, 0) * 5)::DECIMAL(14, 2) AS inventory_value
FROM account_inputs
LEFT JOIN answers USING (session_id, input_pos)
