-- uses: ingest_schedules, stream_latest_flights
WITH changes AS (
    SELECT DISTINCT ON (flight_iata, dep_time_utc) *
    FROM ingest_schedules
    WHERE flight_iata IS NOT NULL
    ORDER BY _fetched_at DESC, COLUMNS(*) DESC NULLS LAST
), candidates AS (
    SELECT * EXCLUDE (airline_iata), true AS was_stored FROM stream_latest_flights
    UNION ALL
    SELECT flight_iata, dep_time_utc, dep_iata, arr_iata, status,
           try_cast(dep_delayed AS INTEGER), try_cast(arr_delayed AS INTEGER),
           CAST(make_timestamp(dep_time_ts * 1000000) AS DATE), CAST(_fetched_at AS TIMESTAMP), false
    FROM changes
)
SELECT * EXCLUDE (was_stored),
       CASE WHEN was_stored THEN 'kept' WHEN count(*) OVER flight = 2 THEN 'updated' ELSE 'inserted' END AS action
FROM candidates
WINDOW flight AS (PARTITION BY flight_iata, dep_time_utc)
QUALIFY row_number() OVER (flight ORDER BY fetched_at DESC, was_stored DESC) = 1
