WITH used(id) AS (
    SELECT 0
    UNION SELECT id FROM parse_sessions
    UNION SELECT session_id FROM profile_snapshots
    UNION SELECT session_id FROM account_inputs
), watch_list AS (
    SELECT
        (SELECT max(id) + 1 FROM used) AS session_id,
        (SELECT max(parse_time) + INTERVAL 24 HOURS FROM account_inputs) AS parse_time,
        row_number() OVER (ORDER BY min((listed.session_id, listed.input_pos))) AS input_pos,
        account_input
    FROM account_inputs AS listed
    GROUP BY account_input
), observed AS (
    WITH account_inputs AS (FROM watch_list),
        replayed AS {{replayed_answers}},
        api_responses AS (FROM replayed)
    FROM {{build_observations}}
)
SELECT
    input_pos AS list_no, account_input, success, error_code, account_id,
    if(success, account_id NOT IN (SELECT account_id FROM profiles), NULL) AS new_profile,
    account_level, games_count, library_value, inventory_value, session_id, parse_time,
    count(*) FILTER (success) OVER () AS successful_profiles,
    count(*) FILTER (NOT success) OVER () AS failed_profiles,
    if(bool_or(success) OVER (), 'success', 'failed') AS status
FROM watch_list
JOIN observed USING (session_id, input_pos)
