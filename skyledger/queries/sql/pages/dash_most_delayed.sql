-- uses: dash_flight_details
SELECT flight_iata, airline_iata, dep_iata, arr_iata, arr_delay_minutes, weather_category, flight_date
FROM dash_flight_details
WHERE arr_delay_minutes > 0
ORDER BY arr_delay_minutes DESC, flight_iata, flight_date, arr_iata, dep_iata, airline_iata, weather_category
LIMIT 20
