-- uses: current_flights, flagged_positions
WITH matched AS (
    SELECT flight_iata, dep_time_utc, icao24, position_timestamp, bool_or(holding) AS holding,
           count(*) OVER (PARTITION BY flight_iata, dep_time_utc, icao24) AS address_fixes
    FROM current_flights
    LEFT JOIN flagged_positions
           ON nullif(callsign, '') = flight_icao
          AND position_timestamp BETWEEN dep_scheduled_utc - INTERVAL 1 HOUR AND arr_scheduled_utc + INTERVAL 6 HOUR
    GROUP BY 1, 2, 3, 4
)
SELECT flight_iata, dep_time_utc, first(m.icao24 ORDER BY address_fixes DESC, m.icao24) AS icao24,
       count(m.icao24) AS fixes, count(*) FILTER (holding) AS holding_fixes,
       min(position_timestamp) AS first_seen, max(position_timestamp) AS last_seen
FROM matched m
GROUP BY 1, 2
