-- uses: backfill_congestion
SELECT * EXCLUDE (ingestion_date) FROM backfill_congestion
