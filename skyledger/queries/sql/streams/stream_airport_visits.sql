-- uses: airport_positions
WITH marked AS (
    SELECT *, position_timestamp > lag(position_timestamp) OVER track + INTERVAL 600 SECOND AS opens
    FROM airport_positions
    WHERE position_timestamp IS NOT NULL
    WINDOW track AS (PARTITION BY airport_iata, icao24 ORDER BY position_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY airport_iata, icao24 ORDER BY position_timestamp) AS visit
    FROM marked
)
SELECT airport_iata, icao24, min(position_timestamp) AS visit_start, max(position_timestamp) AS visit_end,
       count(*) AS reports, count(*) FILTER (holding) AS holding_reports, bool_or(on_ground IS TRUE) AS touched_ground
FROM numbered
GROUP BY airport_iata, icao24, visit
