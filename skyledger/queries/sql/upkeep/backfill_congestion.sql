-- uses: airport_traffic
SELECT * FROM airport_traffic WHERE ingestion_date IS NOT NULL
