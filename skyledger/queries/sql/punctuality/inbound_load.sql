-- uses: current_flights
WITH legs AS (
    SELECT arr_iata AS airport_iata, dep_scheduled_utc + to_minutes(coalesce(dep_delay_minutes, 0)) AS leaves,
           arr_scheduled_utc + to_minutes(coalesce(arr_delay_minutes, 0)) AS arrives
    FROM current_flights
    WHERE flight_status IS DISTINCT FROM 'cancelled' AND dep_iata IS NOT NULL AND arr_iata IS NOT NULL
      AND coalesce(cs_flight_iata, '') IN ('None', 'nan', '') AND arrives > leaves
), loads AS (
    SELECT DISTINCT airport_iata, valid_from,
                    sum(step) OVER (PARTITION BY airport_iata ORDER BY valid_from)::BIGINT AS inbound_flights
    FROM (SELECT airport_iata, date_trunc('minute', leaves) AS valid_from, 1 AS step FROM legs
          UNION ALL SELECT airport_iata, date_trunc('minute', arrives), -1 FROM legs)
), changes AS (
    SELECT *
    FROM loads
    QUALIFY inbound_flights <> lag(inbound_flights, 1, 0) OVER (PARTITION BY airport_iata ORDER BY valid_from)
)
SELECT airport_iata, valid_from, lead(valid_from) OVER (PARTITION BY airport_iata ORDER BY valid_from) AS valid_to,
       inbound_flights
FROM changes
QUALIFY inbound_flights > 0
