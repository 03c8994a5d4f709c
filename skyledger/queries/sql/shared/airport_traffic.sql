-- Traffic per airport and hour, both split by ingestion and fetch date and, with those two null, as a whole.
-- uses: airport_positions
SELECT ingestion_date, airport_iata, airport_name, hour_window, snapshot_date,
       count(DISTINCT icao24) AS aircraft_count,
       count(DISTINCT icao24) FILTER (on_ground) AS aircraft_on_ground,
       count(DISTINCT icao24) FILTER (NOT on_ground) AS aircraft_airborne,
       count(DISTINCT icao24) FILTER (holding) AS possible_holding,
       round((avg(baro_altitude) FILTER (NOT on_ground))::DECIMAL(28, 10))::DOUBLE AS avg_airborne_altitude_ft,
       round((avg(velocity) FILTER (NOT on_ground))::DECIMAL(28, 10), 1)::DOUBLE AS avg_airborne_velocity_ms
FROM (SELECT *, CAST(fetched_at AS DATE) AS snapshot_date FROM airport_positions)
GROUP BY airport_iata, airport_name, hour_window, GROUPING SETS ((ingestion_date, snapshot_date), ())
