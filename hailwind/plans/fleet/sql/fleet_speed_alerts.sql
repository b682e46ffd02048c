-- The ten fastest of the newest clean pings that are above 60 mph.
SELECT row_number() OVER (ORDER BY speed_mph DESC, ping_timestamp DESC NULLS FIRST,
                                   driver_id, lat, lon)::INT AS alert_rank, *
FROM {{fleet_latest_pings}}
WHERE speed_mph > 60
QUALIFY alert_rank <= 10
