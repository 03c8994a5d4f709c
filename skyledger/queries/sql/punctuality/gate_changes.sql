-- uses: flight_fetches, readable_times
WITH stands AS (
    SELECT *, dep_iata AS airport_iata, 'dep' AS direction, dep_gate AS gate, dep_time_utc AS due FROM flight_fetches
    UNION ALL SELECT *, arr_iata, 'arr', arr_gate, arr_time_utc FROM flight_fetches
), steps AS (
    SELECT [flight_iata, dep_time_utc] AS flight, airport_iata, direction,
           CAST(make_timestamp(dep_time_ts * 1000000) AS DATE) AS flight_date,
           gate <> lag(gate) OVER (PARTITION BY flight, airport_iata, direction, flight_date ORDER BY _fetched_at)
               AS changed,
           CAST(_fetched_at AS TIMESTAMP) >= clock - INTERVAL 1 HOUR AS is_late
    FROM stands LEFT JOIN readable_times ON time_text = due
    WHERE airport_iata IS NOT NULL AND gate NOT IN ('None', 'nan', '')
)
SELECT airport_iata, direction, flight_date, count(DISTINCT flight) AS flights,
       count(DISTINCT flight) FILTER (changed) AS changed_flights, count(*) FILTER (changed) AS gate_changes,
       count(*) FILTER (changed AND is_late) AS late_changes
FROM steps
GROUP BY ALL
