-- uses: dated_arrivals
SELECT arr_iata AS airport_iata, flight_date, arr_flight_category AS weather_category, count(*) AS total_flights,
       count(*) FILTER (flight_status = 'cancelled') AS cancelled_flights,
       count(*) FILTER (arr_delay_minutes > 0) AS delayed_flights,
       avg(arr_delay_minutes) AS avg_delay_minutes, max(arr_delay_minutes) AS max_delay_minutes,
       100 * cancelled_flights / total_flights AS cancellation_rate_pct,
       100 * delayed_flights / total_flights AS delay_rate_pct
FROM dated_arrivals
GROUP BY 1, 2, 3
