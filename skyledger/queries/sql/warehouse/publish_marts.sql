-- uses: mart_airport_delays, mart_flight_details, mart_weather_impact, mart_airport_congestion
SELECT *, source_rows AS table_rows
FROM (SELECT 'mart_airport_delays' AS table_name, count(*) AS source_rows FROM mart_airport_delays
      UNION ALL SELECT 'mart_flight_details', count(*) FROM mart_flight_details
      UNION ALL SELECT 'mart_weather_impact', count(*) FROM mart_weather_impact
      UNION ALL SELECT 'mart_airport_congestion', count(*) FROM mart_airport_congestion)
