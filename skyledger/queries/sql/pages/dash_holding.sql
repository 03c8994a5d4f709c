-- uses: dash_congestion
SELECT airport_iata, airport_name, hour_window, possible_holding, aircraft_airborne,
       round((100 * possible_holding / aircraft_airborne)::DECIMAL(28, 10), 1)::DOUBLE AS holding_pct
FROM dash_congestion
WHERE possible_holding > 0
