-- uses: mart_airport_congestion
PIVOT (SELECT hour_window, lower(airport_iata) AS code, aircraft_count
       FROM mart_airport_congestion
       WHERE hour_window IS NOT NULL)
ON code IN ('ewr', 'ord', 'sfo', 'jfk', 'lax', 'atl', 'dfw')
USING sum(aircraft_count)::BIGINT
GROUP BY hour_window
