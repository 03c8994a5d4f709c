SELECT icao24, trim(callsign, ' ') AS callsign, origin_country,
       make_timestamp(time_position * 1000000) AS position_timestamp,
       make_timestamp(last_contact * 1000000) AS last_contact_timestamp,
       longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate,
       geo_altitude, squawk, spi, position_source,
       CAST(_fetched_at AS TIMESTAMP) AS fetched_at, _source AS source, date AS ingestion_date
FROM raw_positions
WHERE icao24 IS NOT NULL
