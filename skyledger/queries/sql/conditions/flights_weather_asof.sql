-- uses: current_flights, stg_weather
WITH ends AS (
    SELECT flight_iata, dep_time_utc, 'dep' AS flight_end, dep_iata AS airport, dep_scheduled_utc AS due
    FROM current_flights
    UNION ALL SELECT flight_iata, dep_time_utc, 'arr', arr_iata, arr_scheduled_utc FROM current_flights
), in_force AS (
    SELECT *
    FROM ends JOIN stg_weather ON icao_id[2:] = airport AND obs_timestamp BETWEEN due - INTERVAL 2 HOUR AND due
    QUALIFY row_number() OVER (PARTITION BY flight_iata, dep_time_utc, flight_end
                               ORDER BY obs_timestamp DESC, fetched_at DESC, flight_category DESC, temp_c DESC,
                                        wind_speed_knots DESC) = 1
)
SELECT f.flight_iata, f.dep_time_utc, dep_iata, arr_iata, flight_status, arr_delay_minutes,
       d.obs_timestamp AS dep_obs_time, d.flight_category AS dep_flight_category,
       a.obs_timestamp AS arr_obs_time, a.flight_category AS arr_flight_category,
       a.temp_c AS arr_temp_c, a.wind_speed_knots AS arr_wind_speed_knots
FROM current_flights f
LEFT JOIN in_force d
       ON d.flight_end = 'dep' AND d.flight_iata = f.flight_iata AND d.dep_time_utc IS NOT DISTINCT FROM f.dep_time_utc
LEFT JOIN in_force a
       ON a.flight_end = 'arr' AND a.flight_iata = f.flight_iata AND a.dep_time_utc IS NOT DISTINCT FROM f.dep_time_utc
