-- uses: current_flights, stg_weather, monitored_airports, severity_ranks, airport_positions
WITH events AS (
    SELECT arr_iata AS airport_iata, arr_scheduled_utc AS moment, flight_iata, flight_status, arr_delay_minutes
    FROM current_flights
    UNION ALL BY NAME
    SELECT icao_id[2:] AS airport_iata, obs_timestamp AS moment, severity
    FROM stg_weather LEFT JOIN severity_ranks ON category = flight_category
    UNION ALL BY NAME
    SELECT airport_iata, position_timestamp AS moment, icao24, holding FROM airport_positions
)
SELECT airport_iata, date_trunc('hour', moment) AS hour_window, count(flight_iata) AS arrivals,
       count(*) FILTER (flight_status = 'cancelled') AS cancelled_flights, avg(arr_delay_minutes) AS avg_delay_minutes,
       max(severity) AS worst_severity_rank, count(DISTINCT icao24) AS aircraft_count,
       count(DISTINCT icao24) FILTER (holding) AS possible_holding
FROM events JOIN monitored_airports ON code = airport_iata
WHERE moment IS NOT NULL
GROUP BY ALL
