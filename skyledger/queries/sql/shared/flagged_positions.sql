-- uses: stg_positions
SELECT *, date_trunc('hour', position_timestamp) AS hour_window,
       (NOT on_ground AND baro_altitude < 3000 AND vertical_rate > -2 AND vertical_rate < 2) IS TRUE AS holding
FROM stg_positions
