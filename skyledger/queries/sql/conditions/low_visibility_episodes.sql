-- uses: current_flights, station_reports
WITH marked AS (
    SELECT *, (least(severity, lag(severity, 1, 0) OVER station) >= 3
               AND obs_timestamp <= lag(obs_timestamp) OVER station + INTERVAL 2 HOUR) IS NOT TRUE AS opens
    FROM station_reports
    WINDOW station AS (PARTITION BY icao_id ORDER BY obs_timestamp)
), episodes AS (
    SELECT icao_id, min(obs_timestamp) AS episode_start, max(obs_timestamp) AS episode_end, count(*) AS reports,
           count(*) FILTER (severity = 4) AS lifr_reports
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY icao_id ORDER BY obs_timestamp) AS episode FROM marked)
    WHERE severity >= 3
    GROUP BY icao_id, episode
)
SELECT episodes.*, count(flight_iata) AS arrivals, count(*) FILTER (flight_status = 'cancelled') AS cancelled_flights,
       avg(arr_delay_minutes) AS avg_delay_minutes
FROM episodes
LEFT JOIN current_flights ON arr_iata = icao_id[2:] AND arr_scheduled_utc BETWEEN episode_start AND episode_end
GROUP BY ALL
