-- uses: payload_records
SELECT feed, date, count(*) AS row_count, count(*) FILTER (added) AS added_rows, count(DISTINCT _fetched_at) AS runs,
       max(CAST(_fetched_at AS TIMESTAMP)) AS last_fetched_at
FROM (SELECT feed, date, _fetched_at, true AS added FROM payload_records
      UNION ALL SELECT 'flights', date, _fetched_at, false FROM raw_flights
      UNION ALL SELECT 'weather', date, _fetched_at, false FROM raw_weather
      UNION ALL SELECT 'positions', date, _fetched_at, false FROM raw_positions)
GROUP BY ALL
