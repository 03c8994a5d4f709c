-- uses: stg_positions
SELECT icao24, callsign, position_timestamp, latitude, longitude, baro_altitude, on_ground,
       min(position_timestamp) OVER aircraft AS first_seen, count(*) OVER aircraft AS reports
FROM stg_positions
WHERE position_timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
WINDOW aircraft AS (PARTITION BY icao24)
QUALIFY row_number() OVER (aircraft ORDER BY position_timestamp DESC, fetched_at DESC, latitude DESC, longitude DESC,
                                             baro_altitude DESC, on_ground DESC, callsign DESC) = 1
