-- uses: payload_records
SELECT record ->> 0 AS icao24, record ->> 1 AS callsign, record ->> 2 AS origin_country,
       try_cast(record ->> 3 AS BIGINT) AS time_position, try_cast(record ->> 4 AS BIGINT) AS last_contact,
       try_cast(record ->> 5 AS DOUBLE) AS longitude, try_cast(record ->> 6 AS DOUBLE) AS latitude,
       try_cast(record ->> 7 AS DOUBLE) AS baro_altitude, try_cast(record ->> 8 AS BOOLEAN) AS on_ground,
       try_cast(record ->> 9 AS DOUBLE) AS velocity, try_cast(record ->> 10 AS DOUBLE) AS true_track,
       try_cast(record ->> 11 AS DOUBLE) AS vertical_rate, try_cast(record ->> 12 AS BIGINT[]) AS sensors,
       try_cast(record ->> 13 AS DOUBLE) AS geo_altitude, record ->> 14 AS squawk,
       try_cast(record ->> 15 AS BOOLEAN) AS spi, try_cast(record ->> 16 AS INTEGER) AS position_source,
       _fetched_at, 'opensky' AS _source, date
FROM payload_records
WHERE feed = 'positions'
