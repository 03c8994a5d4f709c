-- uses: airfield_positions
SELECT airport_iata, hour_window, count(DISTINCT icao24) AS aircraft_count,
       count(DISTINCT icao24) FILTER (NOT on_ground) AS aircraft_airborne,
       count(DISTINCT icao24) FILTER (holding) AS possible_holding, max(in_snapshot) AS peak_aircraft
FROM (SELECT *, count(DISTINCT icao24) OVER (PARTITION BY airport_iata, hour_window, fetched_at) AS in_snapshot
      FROM airfield_positions)
WHERE hour_window IS NOT NULL
GROUP BY ALL
