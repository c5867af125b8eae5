SELECT * EXCLUDE (total_library_value, total_inventory_value) FROM {{snapshot_figures}}
