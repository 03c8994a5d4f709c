SELECT * FROM raw_flights UNION ALL BY NAME SELECT * FROM raw_flights_early
