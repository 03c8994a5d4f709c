-- uses: dash_weather_impact
SELECT airport_iata, count(*) AS row_count, count(weather_severity_rank) AS ranked_rows,
       avg(weather_severity_rank) AS avg_severity_rank
FROM dash_weather_impact
GROUP BY ALL
