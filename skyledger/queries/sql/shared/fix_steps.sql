-- Each distinct fix with the seconds and kilometres since its address's previous one.
SELECT icao24, make_timestamp(time_position * 1000000) AS fixed_at,
       time_position - lag(time_position) OVER track AS seconds,
       2 * 6371 * asin(sqrt(sin(radians(latitude - lag(latitude) OVER track) / 2) ** 2
                            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
                              * sin(radians(longitude - lag(longitude) OVER track) / 2) ** 2)) AS km
FROM (SELECT DISTINCT icao24, time_position, latitude, longitude FROM raw_positions)
WHERE COLUMNS(*) IS NOT NULL
WINDOW track AS (PARTITION BY icao24 ORDER BY time_position, latitude, longitude)
