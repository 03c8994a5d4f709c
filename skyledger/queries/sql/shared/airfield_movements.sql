-- Each takeoff and landing, with the time of its fix on the ground, once per airfield whose box holds that fix.
WITH steps AS (
    SELECT fix AS later, lag(fix) OVER (PARTITION BY icao24 ORDER BY fix) AS earlier
    FROM (SELECT DISTINCT icao24, time_position, on_ground, latitude, longitude FROM raw_positions) fix
    WHERE COLUMNS(*) IS NOT NULL
), movements AS (
    SELECT earlier.on_ground AS is_takeoff, unnest(if(earlier.on_ground, earlier, later))
    FROM steps
    WHERE earlier.on_ground <> later.on_ground AND later.time_position - earlier.time_position BETWEEN 1 AND 300
)
SELECT icao24, airport_iata, is_takeoff, make_timestamp(time_position * 1000000) AS moved_at
FROM movements
JOIN airfield_boxes ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
