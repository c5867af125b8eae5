SELECT
    id AS snapshot_id, profile_id, session_id, parsed_at, inventory_value,
    lag(id) OVER history AS previous_snapshot_id,
    lag(inventory_value) OVER history AS previous_value
FROM profile_snapshots
WHERE status = 'success' AND parsed_at IS NOT NULL AND inventory_value > 0
WINDOW history AS (PARTITION BY profile_id ORDER BY parsed_at, id)
QUALIFY 2 * inventory_value <= previous_value
