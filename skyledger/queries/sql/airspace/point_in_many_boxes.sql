-- uses: airfield_positions
SELECT airport_iata, icao24, position_timestamp, latitude, longitude FROM airfield_positions
