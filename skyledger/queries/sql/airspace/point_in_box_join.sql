-- uses: airport_positions
SELECT airport_iata, airport_name, icao24, callsign, position_timestamp, latitude, longitude,
       holding AS possible_holding_pattern
FROM airport_positions
