-- uses: newest_listings, readable_times, flight_track_match, airfield_movements
WITH gated AS (
    SELECT n.flight_iata, n.dep_time_utc, dep_iata, arr_iata, icao24, o.clock AS gate_out, i.clock AS gate_in
    FROM newest_listings n
    JOIN flight_track_match m ON m.flight_iata = n.flight_iata AND m.dep_time_utc IS NOT DISTINCT FROM n.dep_time_utc
    LEFT JOIN readable_times o ON o.time_text = dep_actual_utc
    LEFT JOIN readable_times i ON i.time_text = arr_actual_utc
), timed AS (
    SELECT flight_iata, dep_time_utc, dep_iata, arr_iata, gate_out,
           min(moved_at) FILTER (is_takeoff AND airport_iata = dep_iata
                                 AND moved_at BETWEEN gate_out AND gate_out + INTERVAL 2 HOUR) AS takeoff_at,
           max(moved_at) FILTER (NOT is_takeoff AND airport_iata = arr_iata
                                 AND moved_at BETWEEN gate_in - INTERVAL 2 HOUR AND gate_in) AS landing_at,
           gate_in
    FROM gated LEFT JOIN airfield_movements USING (icao24)
    GROUP BY flight_iata, dep_time_utc, dep_iata, arr_iata, gate_out, gate_in
)
SELECT *, date_sub('second', gate_out, takeoff_at) AS taxi_out_seconds,
       date_sub('second', takeoff_at, landing_at) AS airborne_seconds,
       date_sub('second', landing_at, gate_in) AS taxi_in_seconds
FROM timed
