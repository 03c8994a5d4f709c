-- The raw row that counts for each flight: that of its latest fetch.
-- uses: flight_fetches
SELECT *
FROM flight_fetches
QUALIFY row_number() OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY _fetched_at DESC) = 1
