-- uses: dated_arrivals
SELECT arr_iata AS airport_iata, flight_date,
       (row_number() OVER (PARTITION BY arr_iata, flight_date
                           ORDER BY arr_delay_minutes DESC, flight_iata, dep_time_utc))::INTEGER AS delay_rank,
       flight_iata, dep_time_utc, arr_delay_minutes, arr_flight_category AS weather_category
FROM dated_arrivals
WHERE arr_iata IS NOT NULL AND flight_date IS NOT NULL AND arr_delay_minutes > 0
QUALIFY delay_rank <= 20
