-- uses: dash_flight_details
SELECT airline_iata, count(*) AS total_flights, avg(arr_delay_minutes) AS avg_delay_minutes,
       count(*) FILTER (flight_status = 'cancelled') AS cancellations
FROM dash_flight_details
GROUP BY ALL
