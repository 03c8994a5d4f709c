-- uses: stg_flights, stg_weather, stg_positions, int_flights_with_weather, publish_marts
SELECT 'stg_flights' AS model, 'staging' AS layer, count(*) AS row_count FROM stg_flights
UNION ALL SELECT 'stg_weather', 'staging', count(*) FROM stg_weather
UNION ALL SELECT 'stg_positions', 'staging', count(*) FROM stg_positions
UNION ALL SELECT 'int_flights_with_weather', 'intermediate', count(*) FROM int_flights_with_weather
UNION ALL SELECT table_name, 'marts', source_rows FROM publish_marts
