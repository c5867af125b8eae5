WITH timed AS (
    SELECT * FROM {{timed_snapshots}}
), sound AS (
    SELECT * FROM timed
    WHERE status = 'success' AND NOT placeholder
        AND account_level IS NOT NULL AND games_count IS NOT NULL AND value IS NOT NULL
)
SELECT
    timed.profile_id, timed.session_id, sound.session_id AS source_session_id,
    sound.account_level, sound.games_count, sound.library_value, sound.inventory_value
FROM timed
LEFT JOIN sound ON sound.profile_id = timed.profile_id
    AND (sound.parse_time, sound.session_id) < (timed.parse_time, timed.session_id)
WHERE timed.placeholder
QUALIFY row_number() OVER (
    PARTITION BY timed.id ORDER BY sound.parse_time DESC, sound.session_id DESC
) = 1
