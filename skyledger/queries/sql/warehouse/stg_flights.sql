-- uses: current_flights
SELECT * EXCLUDE (dep_time_utc) FROM current_flights
