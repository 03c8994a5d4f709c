-- uses: current_flights
SELECT dep_iata, arr_iata, airline_iata, count(*) AS total_flights,
       count(*) FILTER (flight_status = 'cancelled') AS cancelled_flights,
       count(*) FILTER (arr_delay_minutes > 0) AS delayed_flights,
       avg(arr_delay_minutes) AS avg_delay_minutes,
       quantile_cont(arr_delay_minutes::DOUBLE, 0.5) AS median_delay_minutes,
       quantile_cont(arr_delay_minutes::DOUBLE, 0.9) AS p90_delay_minutes
FROM current_flights
GROUP BY ALL
