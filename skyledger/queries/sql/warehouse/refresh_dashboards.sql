-- uses: dash_airport_delays, dash_flight_details, dash_most_delayed, dash_airline_delays
-- uses: dash_weather_impact, dash_congestion, dash_holding
SELECT 'dash_airport_delays' AS dataset, 'index' AS page, count(*) AS row_count FROM dash_airport_delays
UNION ALL SELECT 'dash_flight_details', 'flights', count(*) FROM dash_flight_details
UNION ALL SELECT 'dash_most_delayed', 'flights', count(*) FROM dash_most_delayed
UNION ALL SELECT 'dash_airline_delays', 'flights', count(*) FROM dash_airline_delays
UNION ALL SELECT 'dash_weather_impact', 'weather', count(*) FROM dash_weather_impact
UNION ALL SELECT 'dash_congestion', 'congestion', count(*) FROM dash_congestion
UNION ALL SELECT 'dash_holding', 'congestion', count(*) FROM dash_holding
