-- uses: airfield_movements
SELECT airport_iata, date_trunc('hour', moved_at) AS hour_window,
       count(*) FILTER (is_takeoff) AS takeoffs, count(*) FILTER (NOT is_takeoff) AS landings
FROM airfield_movements
GROUP BY ALL
