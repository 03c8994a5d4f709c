-- uses: stg_flights, stg_weather, severity_ranks, int_flights_with_weather
WITH group_sizes AS (SELECT arr_iata, arr_flight_category, count(*) AS pairs FROM int_flights_with_weather GROUP BY ALL)
SELECT arr_iata AS airport_iata, flight_date, flight_category, visibility, wind_speed_knots, temp_c, sky_cover,
       arr_delay_minutes AS delay_minutes, flight_status,
       pairs AS flights_in_category, severity AS weather_severity_rank
FROM stg_flights
JOIN group_sizes USING (arr_iata)
JOIN stg_weather ON icao_id[2:] = arr_iata AND flight_category = arr_flight_category
LEFT JOIN severity_ranks ON category = flight_category
