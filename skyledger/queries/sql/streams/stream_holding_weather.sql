-- uses: stg_weather, airport_positions
SELECT DISTINCT airport_iata, icao24, position_timestamp, obs_timestamp, flight_category
FROM airport_positions
JOIN stg_weather ON icao_id[2:] = airport_iata
                AND position_timestamp >= obs_timestamp AND position_timestamp < obs_timestamp + INTERVAL 1 HOUR
WHERE holding AND flight_category IN ('IFR', 'LIFR')
