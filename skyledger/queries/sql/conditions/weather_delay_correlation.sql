-- uses: severity_ranks, flights_weather_asof
SELECT arr_iata AS airport_iata, count(*) AS flights,
       nullif(corr(arr_delay_minutes, severity), 'NaN') AS corr_severity,
       nullif(corr(arr_delay_minutes, arr_wind_speed_knots), 'NaN') AS corr_wind,
       nullif(corr(arr_delay_minutes, arr_temp_c), 'NaN') AS corr_temp
FROM flights_weather_asof JOIN severity_ranks ON category = arr_flight_category
WHERE arr_delay_minutes IS NOT NULL AND arr_wind_speed_knots IS NOT NULL AND arr_temp_c IS NOT NULL
GROUP BY ALL
