-- uses: fix_steps
SELECT icao24, count(*) AS fixes, count(*) FILTER (jumped) AS jumps, max(km) FILTER (jumped) AS longest_jump_km,
       min(fixed_at) FILTER (jumped) AS first_jump_at
FROM (SELECT *, km > 0.4 * greatest(seconds, 1) AS jumped FROM fix_steps)
GROUP BY icao24
HAVING jumps > 0
