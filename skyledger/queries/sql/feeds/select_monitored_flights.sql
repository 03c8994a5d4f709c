-- uses: monitored_airports
WITH listings AS (SELECT flight_iata, dep_time_utc, dep_iata, arr_iata, status, _fetched_at FROM raw_flights)
SELECT code AS airport_iata, 'arr' AS direction, listings.* FROM listings JOIN monitored_airports ON code = arr_iata
UNION ALL
SELECT code, 'dep', listings.* FROM listings JOIN monitored_airports ON code = dep_iata
