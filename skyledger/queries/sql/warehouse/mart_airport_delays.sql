-- uses: int_flights_with_weather
SELECT arr_iata AS airport_iata, flight_date, arr_flight_category AS weather_category,
       count(*) AS total_flights,
       count(*) FILTER (flight_status = 'cancelled') AS cancelled_flights,
       count(*) FILTER (arr_delay_minutes > 0) AS delayed_flights,
       round(avg(arr_delay_minutes)::DECIMAL(28, 10), 2)::DOUBLE AS avg_delay_minutes,
       max(arr_delay_minutes) AS max_delay_minutes,
       round((100 * cancelled_flights / total_flights)::DECIMAL(28, 10), 2)::DOUBLE AS cancellation_rate_pct,
       round((100 * delayed_flights / total_flights)::DECIMAL(28, 10), 2)::DOUBLE AS delay_rate_pct,
       round(avg(arr_temp_c)::DECIMAL(28, 10), 1)::DOUBLE AS avg_temp_c,
       round(avg(arr_wind_speed_knots)::DECIMAL(28, 10), 1)::DOUBLE AS avg_wind_speed_knots
FROM int_flights_with_weather
GROUP BY 1, 2, 3
