-- The legs that would take more than 120 mph.
SELECT * FROM {{driver_legs}} WHERE jump_miles > 120 * gap_seconds / 3600
