-- uses: fix_steps
SELECT icao24, min(fixed_at) AS segment_start, max(fixed_at) AS segment_end, count(*) AS fixes,
       sum(if(seconds <= 900, km, 0)) AS distance_km
FROM (SELECT *, count(*) FILTER (seconds > 900) OVER (PARTITION BY icao24 ORDER BY fixed_at) AS segment FROM fix_steps)
GROUP BY icao24, segment
