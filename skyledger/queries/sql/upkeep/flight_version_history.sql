-- uses: flight_fetches
WITH fetches AS (
    SELECT flight_iata, dep_time_utc, status AS flight_status, try_cast(dep_delayed AS INTEGER) AS dep_delay_minutes,
           try_cast(arr_delayed AS INTEGER) AS arr_delay_minutes, CAST(_fetched_at AS TIMESTAMP) AS fetched_at,
           to_json([flight_status, dep_delay_minutes::TEXT, arr_delay_minutes::TEXT]) AS state
    FROM flight_fetches
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY fetched_at)
              AS changed
    FROM fetches
), numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY fetched_at))::INTEGER AS version
    FROM marked
)
SELECT flight_iata, dep_time_utc, version, flight_status, dep_delay_minutes, arr_delay_minutes,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY flight_iata, dep_time_utc ORDER BY version) AS valid_to,
       count(*) AS fetches
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6
