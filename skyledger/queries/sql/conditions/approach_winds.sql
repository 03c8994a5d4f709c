-- uses: stg_weather, airport_positions
WITH winds AS (
    SELECT DISTINCT ON (code, obs_timestamp) icao_id[2:] AS code, obs_timestamp, wind_speed_knots,
           if(regexp_full_match(wind_dir, '\s*[+-]?\d+(\.0*)?\s*'), try_cast(wind_dir AS DOUBLE), NULL) AS bearing
    FROM stg_weather
    WHERE obs_timestamp IS NOT NULL
    ORDER BY fetched_at DESC, wind_speed_knots DESC, wind_dir DESC
), resolved AS (
    SELECT airport_iata, hour_window,
           if(obs_timestamp >= position_timestamp - INTERVAL 2 HOUR, wind_speed_knots, NULL) AS knots,
           knots * cos(radians(bearing - true_track)) AS headwind,
           abs(knots * sin(radians(bearing - true_track))) AS crosswind
    FROM (SELECT *
          FROM airport_positions
          WHERE NOT on_ground AND baro_altitude < 1000 AND vertical_rate <= -2
            AND true_track IS NOT NULL AND position_timestamp IS NOT NULL)
    ASOF LEFT JOIN winds ON code = airport_iata AND position_timestamp >= obs_timestamp
)
SELECT airport_iata, hour_window, count(*) AS reports, count(headwind) AS reports_with_wind,
       avg(headwind) AS avg_headwind_knots, max(crosswind) AS max_crosswind_knots,
       count(*) FILTER (round(headwind, 6) < -10) AS tailwind_reports
FROM resolved
GROUP BY ALL
