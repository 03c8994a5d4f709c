-- uses: delay_cube
SELECT * EXCLUDE (level, airline_iata) FROM delay_cube WHERE level = 2
