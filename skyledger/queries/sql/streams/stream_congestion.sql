-- uses: airport_traffic
SELECT * EXCLUDE (ingestion_date, airport_name, snapshot_date)
FROM airport_traffic
WHERE ingestion_date IS NULL AND hour_window IS NOT NULL
