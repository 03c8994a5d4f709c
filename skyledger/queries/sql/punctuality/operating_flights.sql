-- uses: current_flights
SELECT operating_flight_iata, dep_time_utc, count(*) OVER flight AS listings,
       list_sort(list(flight_iata) OVER flight) AS sold_as, dep_iata, arr_iata, flight_status, arr_delay_minutes
FROM (SELECT *, if(cs_flight_iata NOT IN ('', 'None', 'nan'), cs_flight_iata, flight_iata) AS operating_flight_iata
      FROM current_flights)
WINDOW flight AS (PARTITION BY operating_flight_iata, dep_time_utc)
QUALIFY row_number() OVER (flight ORDER BY fetched_at DESC, flight_iata <> operating_flight_iata, flight_iata) = 1
