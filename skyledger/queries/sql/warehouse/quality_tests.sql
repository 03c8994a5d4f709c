-- uses: stg_flights, stg_weather, stg_positions, severity_ranks
-- uses: mart_airport_delays, mart_flight_details, mart_weather_impact, mart_airport_congestion
WITH null_counts AS (
    SELECT 'stg_positions' AS model, count(*) - count(COLUMNS(['icao24', 'position_timestamp'])) FROM stg_positions
    UNION ALL BY NAME
    SELECT 'stg_flights' AS model, count(*) - count(COLUMNS(['flight_iata', 'arr_iata', 'dep_iata'])) FROM stg_flights
    UNION ALL BY NAME
    SELECT 'stg_weather' AS model, count(*) - count(COLUMNS(['icao_id', 'obs_timestamp'])) FROM stg_weather
    UNION ALL BY NAME
    SELECT 'mart_airport_delays' AS model,
           count(*) - count(COLUMNS(['airport_iata', 'flight_date', 'total_flights', 'cancellation_rate_pct']))
    FROM mart_airport_delays
    UNION ALL BY NAME
    SELECT 'mart_flight_details' AS model, count(*) - count(COLUMNS(['flight_date', 'arr_iata', 'airline_iata']))
    FROM mart_flight_details
    UNION ALL BY NAME
    SELECT 'mart_weather_impact' AS model,
           count(*) - count(COLUMNS(['airport_iata', 'flight_category', 'weather_severity_rank']))
    FROM mart_weather_impact
    UNION ALL BY NAME
    SELECT 'mart_airport_congestion' AS model,
           count(*) - count(COLUMNS(['airport_iata', 'hour_window', 'aircraft_count']))
    FROM mart_airport_congestion
)
SELECT *, failing_rows = 0 AS passed
FROM (SELECT model, column_name, 'not_null' AS test_name, failing_rows
      FROM (UNPIVOT null_counts ON COLUMNS(* EXCLUDE model) INTO NAME column_name VALUE failing_rows)
      UNION ALL
      SELECT 'mart_weather_impact', 'flight_category', 'accepted_values', count(flight_category)
      FROM mart_weather_impact ANTI JOIN severity_ranks ON category = flight_category)
