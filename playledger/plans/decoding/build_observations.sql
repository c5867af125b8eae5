WITH times AS (
    SELECT
        session_id, input_pos,
        date_trunc('second', coalesce(max(fetched_at), max(parse_time))) AS parsed_at
    FROM account_inputs
    LEFT JOIN api_responses USING (session_id, input_pos)
    GROUP BY session_id, input_pos
), judged AS (
    SELECT
        *,
        CASE
            WHEN account_id IS NULL THEN 'unresolved_id'
            WHEN outcome = 'empty_player' THEN 'empty_player'
            WHEN bad_payload THEN 'bad_payload'
            WHEN length(account_id) > 50 OR length(nickname) > 255 OR length(country) > 10
                OR library_value + inventory_value >= 100000000 THEN 'invalid_value'
        END AS error_code
    FROM times
    LEFT JOIN {{decode_players}} USING (session_id, input_pos)
    JOIN {{decode_levels}} USING (session_id, input_pos)
    JOIN {{value_libraries}} USING (session_id, input_pos)
    JOIN {{value_inventories}} USING (session_id, input_pos)
)
SELECT
    session_id, input_pos, true AS success, error_code,
    account_id, nickname, country, avatar_url, profile_url, account_level, games_count,
    library_value::DECIMAL(10, 2) AS library_value,
    inventory_value::DECIMAL(10, 2) AS inventory_value,
    parsed_at
FROM judged WHERE error_code IS NULL
UNION ALL BY NAME
SELECT session_id, input_pos, false AS success, error_code, parsed_at
FROM judged WHERE error_code IS NOT NULL
