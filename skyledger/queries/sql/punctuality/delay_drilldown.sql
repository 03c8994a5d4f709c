-- uses: delay_cube
SELECT * EXCLUDE (max_delay_minutes) FROM delay_cube
