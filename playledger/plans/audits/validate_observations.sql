WITH checked AS (
    SELECT
        session_id, input_pos,
        unnest([
            CASE WHEN account_id IS NULL THEN 'missing_account_id' END,
            CASE WHEN length(account_id) > 50 THEN 'account_id_length' END,
            CASE WHEN length(nickname) > 255 THEN 'nickname_length' END,
            CASE WHEN length(country) > 10 THEN 'country_length' END,
            CASE WHEN abs(library_value) >= 100000000 THEN 'library_range' END,
            CASE WHEN abs(inventory_value) >= 100000000 THEN 'inventory_range' END,
            CASE WHEN abs(library_value + inventory_value) >= 100000000 THEN 'total_range' END
        ]) AS reason,
        account_id
    FROM staged_observations
    WHERE success
)
SELECT DISTINCT * FROM checked WHERE reason IS NOT NULL
