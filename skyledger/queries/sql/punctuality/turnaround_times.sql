-- uses: current_flights, flight_track_match
WITH stays AS (
    SELECT dep_iata AS airport_iata,
           (epoch(dep_scheduled_utc) - epoch(lag(arr_scheduled_utc) OVER rotation)) / 60 AS planned,
           coalesce(lag(arr_delay_minutes) OVER rotation, 0)::BIGINT AS late_in,
           coalesce(dep_delay_minutes, 0) AS late_out
    FROM current_flights JOIN flight_track_match USING (flight_iata, dep_time_utc)
    WHERE icao24 IS NOT NULL
    WINDOW rotation AS (PARTITION BY icao24 ORDER BY dep_scheduled_utc, flight_iata, dep_time_utc)
    QUALIFY lag(arr_iata) OVER rotation = dep_iata AND planned BETWEEN 0 AND 360
)
SELECT airport_iata, count(*) AS turnarounds, avg(planned) AS avg_scheduled_minutes,
       avg(planned + late_out - late_in) AS avg_actual_minutes, count(*) FILTER (late_in > 0) AS late_inbound,
       avg(late_in - late_out) FILTER (late_in > 0) AS avg_recovered_minutes
FROM stays
GROUP BY ALL
