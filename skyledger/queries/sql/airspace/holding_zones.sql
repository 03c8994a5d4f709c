-- uses: flagged_positions
WITH RECURSIVE busy AS (
    SELECT floor(8 * latitude)::INTEGER AS cell_y, floor(8 * longitude)::INTEGER AS cell_x,
           count(DISTINCT (icao24, position_timestamp)) AS fixes
    FROM flagged_positions
    WHERE holding AND position_timestamp IS NOT NULL AND latitude BETWEEN 25 AND 50 AND longitude BETWEEN -125 AND -65
    GROUP BY ALL
    HAVING fixes >= 3
), reached AS (
    SELECT *, cell_y AS y, cell_x AS x FROM busy
    UNION
    SELECT r.cell_y, r.cell_x, r.fixes, b.cell_y, b.cell_x
    FROM reached r JOIN busy b ON b.cell_y BETWEEN y - 1 AND y + 1 AND b.cell_x BETWEEN x - 1 AND x + 1
)
SELECT cell_y, cell_x, fixes, min([y, x])[1] AS zone_y, min([y, x])[2] AS zone_x, count(*) AS zone_cells
FROM reached
GROUP BY cell_y, cell_x, fixes
