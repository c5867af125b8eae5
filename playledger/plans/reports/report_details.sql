SELECT
    session_id, input_pos,
    row_number() OVER (PARTITION BY session_id ORDER BY input_pos) AS account_no,
    nickname, account_id, country, account_level,
    strftime(parsed_at, '%Y-%m-%d %H:%M:%S') AS parsed_text,
    games_count,
    format('${:,.2f}', library_value::DOUBLE) AS library_text,
    format('${:,.2f}', inventory_value::DOUBLE) AS inventory_text,
    profile_url
FROM (SELECT DISTINCT * FROM staged_observations WHERE success)
