-- uses: current_flights
SELECT grouping(arr_iata, airline_iata, flight_date)::INTEGER AS level,
       arr_iata AS airport_iata, airline_iata, flight_date, count(*) AS total_flights,
       count(*) FILTER (flight_status = 'cancelled') AS cancelled_flights,
       count(*) FILTER (arr_delay_minutes > 0) AS delayed_flights,
       avg(arr_delay_minutes) AS avg_delay_minutes, max(arr_delay_minutes) AS max_delay_minutes
FROM current_flights
GROUP BY CUBE (arr_iata, airline_iata, flight_date)
HAVING count(*) > 0
