-- The greatest raw row of each flight's latest fetch, typed, with its whole key.
-- uses: newest_listings, readable_times
SELECT flight_iata, flight_icao, flight_number, airline_iata, airline_icao,
       dep_iata, dep_icao, dep_terminal, dep_gate,
       read_dep_time.clock AS dep_scheduled,
       read_dep_time_utc.clock AS dep_scheduled_utc,
       read_dep_estimated.clock AS dep_estimated,
       read_dep_actual.clock AS dep_actual,
       try_cast(dep_delayed AS INTEGER) AS dep_delay_minutes,
       arr_iata, arr_icao, arr_terminal, arr_gate, arr_baggage,
       read_arr_time.clock AS arr_scheduled,
       read_arr_time_utc.clock AS arr_scheduled_utc,
       read_arr_estimated.clock AS arr_estimated,
       read_arr_actual.clock AS arr_actual,
       try_cast(arr_delayed AS INTEGER) AS arr_delay_minutes,
       status AS flight_status,
       try_cast(duration AS INTEGER) AS duration_minutes,
       try_cast(try_cast(delayed AS DOUBLE) AS INTEGER) AS total_delay_minutes,
       cs_airline_iata, cs_flight_iata, aircraft_icao,
       CAST(make_timestamp(dep_time_ts * 1000000) AS DATE) AS flight_date,
       CAST(_fetched_at AS TIMESTAMP) AS fetched_at, _source AS source, dep_time_utc
FROM newest_listings w
LEFT JOIN readable_times read_dep_time ON read_dep_time.time_text = w.dep_time
LEFT JOIN readable_times read_dep_time_utc ON read_dep_time_utc.time_text = w.dep_time_utc
LEFT JOIN readable_times read_dep_estimated ON read_dep_estimated.time_text = w.dep_estimated
LEFT JOIN readable_times read_dep_actual ON read_dep_actual.time_text = w.dep_actual
LEFT JOIN readable_times read_arr_time ON read_arr_time.time_text = w.arr_time
LEFT JOIN readable_times read_arr_time_utc ON read_arr_time_utc.time_text = w.arr_time_utc
LEFT JOIN readable_times read_arr_estimated ON read_arr_estimated.time_text = w.arr_estimated
LEFT JOIN readable_times read_arr_actual ON read_arr_actual.time_text = w.arr_actual
