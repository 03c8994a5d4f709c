SELECT time_bucket(INTERVAL 10 MINUTE, fetched) AS window_start, count(*) AS reports,
       count(time_position + latitude + longitude) AS located_reports,
       count(*) FILTER (epoch_us(fetched) // 1000000 - time_position > 60) AS stale_reports
FROM (SELECT *, CAST(_fetched_at AS TIMESTAMP) AS fetched FROM raw_positions)
GROUP BY ALL
