-- The distinct staged successes that fit the store.
SELECT DISTINCT *
FROM staged_observations
ANTI JOIN {{validate_observations}} USING (session_id, input_pos)
WHERE success
