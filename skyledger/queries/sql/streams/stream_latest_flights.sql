-- uses: current_flights
SELECT flight_iata, dep_time_utc, airline_iata, dep_iata, arr_iata, flight_status,
       dep_delay_minutes, arr_delay_minutes, flight_date, fetched_at
FROM current_flights
