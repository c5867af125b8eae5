-- The latest attempt of each call, with its body as `doc` if that is valid JSON.
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc
FROM api_responses
QUALIFY row_number() OVER (
    PARTITION BY session_id, input_pos, endpoint ORDER BY fetched_at DESC
) = 1
