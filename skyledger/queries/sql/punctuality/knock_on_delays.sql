-- uses: current_flights, flight_track_match
WITH RECURSIVE legs AS (
    SELECT f.flight_iata, f.dep_time_utc, icao24, dep_delay_minutes, arr_delay_minutes,
           row_number() OVER rotation AS leg,
           (lag(arr_iata) OVER rotation = dep_iata
            AND lag(arr_delay_minutes) OVER rotation > 0 AND dep_delay_minutes > 0
            AND epoch(dep_scheduled_utc) - epoch(lag(arr_scheduled_utc) OVER rotation) BETWEEN 0 AND 6 * 3600)
           IS TRUE AS inherited
    FROM current_flights f
    JOIN flight_track_match m ON m.flight_iata = f.flight_iata AND m.dep_time_utc = f.dep_time_utc
    WHERE icao24 IS NOT NULL
    WINDOW rotation AS (PARTITION BY icao24 ORDER BY dep_scheduled_utc, f.flight_iata, f.dep_time_utc)
), traced AS (
    SELECT *, flight_iata AS root_flight_iata, dep_time_utc AS root_dep_time_utc, 0 AS depth
    FROM legs
    WHERE NOT inherited
    UNION ALL
    SELECT legs.*, root_flight_iata, root_dep_time_utc, depth + 1
    FROM traced JOIN legs ON legs.icao24 = traced.icao24 AND legs.leg = traced.leg + 1 AND legs.inherited
)
SELECT * EXCLUDE (leg, inherited) FROM traced
