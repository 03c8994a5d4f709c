-- uses: station_reports
WITH steps AS (
    SELECT icao_id, lag(flight_category) OVER station AS from_category, flight_category AS to_category
    FROM station_reports
    WINDOW station AS (PARTITION BY icao_id ORDER BY obs_timestamp)
    QUALIFY obs_timestamp <= lag(obs_timestamp) OVER station + INTERVAL 2 HOUR
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY icao_id, from_category) AS probability
FROM (SELECT icao_id, from_category, to_category, count(*) AS transitions FROM steps GROUP BY ALL)
