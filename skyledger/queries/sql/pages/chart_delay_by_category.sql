-- uses: dash_weather_impact
SELECT flight_category, count(*) AS row_count, count(delay_minutes) AS rows_with_delay,
       sum(delay_minutes)::BIGINT AS total_delay_minutes, avg(delay_minutes) AS avg_delay_minutes
FROM dash_weather_impact
GROUP BY ALL
