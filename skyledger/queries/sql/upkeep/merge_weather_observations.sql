-- uses: ingest_metar
WITH all_copies AS (
    SELECT icaoid AS icao_id, make_timestamp(obstime * 1000000) AS obs_timestamp, fltcat AS flight_category,
           temp AS temp_c, try_cast(wspd AS INTEGER) AS wind_speed_knots, visib AS visibility,
           CAST(_fetched_at AS TIMESTAMP) AS fetched_at
    FROM (SELECT * FROM raw_weather UNION ALL SELECT * FROM ingest_metar)
    WHERE icaoid IS NOT NULL AND obstime IS NOT NULL
)
SELECT * EXCLUDE (fetched_at), min(fetched_at) OVER report AS first_fetched_at, fetched_at AS last_fetched_at
FROM all_copies
WINDOW report AS (PARTITION BY icao_id, obs_timestamp)
QUALIFY row_number() OVER (report ORDER BY fetched_at DESC, flight_category DESC, temp_c DESC,
                                           wind_speed_knots DESC, visibility DESC) = 1
