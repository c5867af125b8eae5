WITH starts AS (
    SELECT session_id, min(parsed_at) AS first_success
    FROM staged_observations WHERE success GROUP BY session_id
), blocks(session_id, block_no, fields, texts) AS (
    SELECT
        session_id, 0,
        ['date', 'accounts', 'total_games', 'average_level', 'total_level', 'total_value'],
        [
            if(id IS NULL, strftime(first_success, '%d.%m.%Y %H:%M:%S'), parse_time_display),
            accounts::VARCHAR, total_games::VARCHAR, printf('%.1f', average_level),
            total_level::VARCHAR, format('${:,.2f}', total_value::DOUBLE)
        ]
    FROM {{report_summary}}
    JOIN starts USING (session_id)
    LEFT JOIN parse_sessions ON id = session_id
    UNION ALL
    SELECT
        session_id, account_no,
        [
            'nickname', 'account_id', 'country', 'account_level', 'parsed_at', 'games_count',
            'library_value', 'inventory_value', 'profile_url'
        ],
        [
            nickname, account_id, country, account_level::VARCHAR, parsed_text,
            games_count::VARCHAR, library_text, inventory_text, profile_url
        ]
    FROM {{report_details}}
), entries AS (
    SELECT
        session_id, block_no,
        generate_subscripts(fields, 1) AS item, unnest(fields) AS field, unnest(texts) AS text
    FROM blocks
)
SELECT
    session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY block_no, item) AS line_no,
    field,
    regexp_replace(coalesce(text, 'None'), '[\r\n]', ' ', 'g') AS value
FROM entries
