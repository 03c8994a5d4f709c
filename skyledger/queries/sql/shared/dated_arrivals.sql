-- uses: current_flights, flights_weather_asof
SELECT w.*, flight_date
FROM flights_weather_asof w
JOIN current_flights f ON f.flight_iata = w.flight_iata AND f.dep_time_utc IS NOT DISTINCT FROM w.dep_time_utc
