SELECT
    account_id,
    count(*) OVER account AS observations,
    min(parsed_at) OVER account AS first_seen,
    parsed_at AS last_seen,
    nickname, account_level, games_count,
    library_value + inventory_value AS total_value,
    max(library_value + inventory_value) OVER account AS peak_value
FROM (SELECT DISTINCT * FROM staged_observations WHERE success AND account_id IS NOT NULL)
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (
    PARTITION BY account_id ORDER BY parsed_at DESC, session_id DESC, input_pos DESC
) = 1
