-- uses: mart_airport_congestion
SELECT airport_iata, sum(m.aircraft_count)::BIGINT AS aircraft_count,
       sum(m.aircraft_airborne)::BIGINT AS aircraft_airborne, sum(m.aircraft_on_ground)::BIGINT AS aircraft_on_ground,
       max(m.aircraft_count) AS peak_aircraft_count
FROM mart_airport_congestion m
GROUP BY airport_iata
