-- uses: airport_positions
WITH moments AS (
    SELECT airport_iata, icao24, position_timestamp AS moment, bool_or(holding) AS flagged,
           min(baro_altitude) FILTER (holding) AS low, max(baro_altitude) FILTER (holding) AS high
    FROM airport_positions
    WHERE position_timestamp IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, (flagged AND lag(flagged) OVER track AND moment <= lag(moment) OVER track + INTERVAL 180 SECOND)
              IS NOT TRUE AS opens
    FROM moments
    WINDOW track AS (PARTITION BY airport_iata, icao24 ORDER BY moment)
)
SELECT airport_iata, icao24, min(moment) AS episode_start, max(moment) AS episode_end, count(*) AS moments,
       min(low) AS min_altitude, max(high) AS max_altitude
FROM (SELECT *, count_if(opens) OVER (PARTITION BY airport_iata, icao24 ORDER BY moment) AS episode FROM marked)
GROUP BY airport_iata, icao24, episode
HAVING episode_end >= episode_start + INTERVAL 240 SECOND
