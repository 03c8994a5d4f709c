-- uses: current_flights, monitored_airports
WITH RECURSIVE legs AS (
    SELECT dep_iata, arr_iata, dep_scheduled_utc + to_minutes(coalesce(dep_delay_minutes, 0)) AS leaves,
           arr_scheduled_utc + to_minutes(coalesce(arr_delay_minutes, 0)) AS arrives
    FROM current_flights
    WHERE flight_status IS DISTINCT FROM 'cancelled' AND arr_iata IS NOT NULL AND arrives > leaves
), reached AS (
    SELECT code AS origin_iata, arr_iata AS airport_iata, arrives
    FROM legs JOIN monitored_airports ON code = dep_iata
    WHERE leaves >= TIMESTAMP '2024-02-27'
    UNION
    SELECT origin_iata, arr_iata, legs.arrives
    FROM reached JOIN legs ON dep_iata = airport_iata AND leaves >= reached.arrives + INTERVAL 45 MINUTE
)
SELECT origin_iata, airport_iata, min(arrives) AS earliest_arrival
FROM reached
WHERE origin_iata <> airport_iata
GROUP BY ALL
