-- uses: stg_flights, stg_weather
SELECT flight_date, flight_status, flight_iata, flight_number,
       dep_iata, dep_terminal, dep_scheduled, dep_actual, dep_delay_minutes,
       arr_iata, arr_terminal, arr_scheduled, arr_actual, arr_delay_minutes,
       total_delay_minutes, duration_minutes, airline_iata, airline_icao, aircraft_icao,
       obs_timestamp AS arr_weather_obs_time, temp_c AS arr_temp_c, dewpoint_c AS arr_dewpoint_c,
       wind_dir AS arr_wind_dir, wind_speed_knots AS arr_wind_speed_knots, wind_gust_knots AS arr_wind_gust_knots,
       visibility AS arr_visibility, weather_phenomena AS arr_weather_phenomena, sky_cover AS arr_sky_cover,
       flight_category AS arr_flight_category, stg_flights.fetched_at, stg_flights.source
FROM stg_flights LEFT JOIN stg_weather ON icao_id[2:] = arr_iata
