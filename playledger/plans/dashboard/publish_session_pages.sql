SELECT
    session_id, profile_id, account_id, nickname,
    coalesce(nullif(country, ''), 'Неизвестно') AS country,
    nullif(avatar_url, '') AS avatar_url,
    profile_url, snapshot_level, games_count,
    format('${:,.2f}', library_value::DOUBLE) AS library_text,
    format('${:,.2f}', inventory_value::DOUBLE) AS inventory_text,
    format('${:,.2f}', total_value::DOUBLE) AS total_text
FROM {{session_profiles}}
WHERE session_id IN (SELECT id FROM parse_sessions)
