WITH ages AS (
    SELECT feed, date, CAST(_fetched_at[:10] AS DATE) AS fetch_date,
           epoch_us(CAST(_fetched_at AS TIMESTAMP)) // 1000000 - event_time AS seconds
    FROM (SELECT 'weather' AS feed, obstime AS event_time, _fetched_at, date FROM raw_weather
          UNION ALL SELECT 'positions', time_position, _fetched_at, date FROM raw_positions)
)
SELECT feed, fetch_date, count(*) AS row_count, count(*) FILTER (date > fetch_date) AS late_rows,
       count(*) - count(seconds) AS untimed_rows, quantile_cont(seconds::DOUBLE, 0.5) AS median_age_seconds,
       quantile_cont(seconds::DOUBLE, 0.99) AS p99_age_seconds, max(seconds) AS max_age_seconds
FROM ages
GROUP BY ALL
