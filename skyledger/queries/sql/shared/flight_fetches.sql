-- The greatest raw row of each flight and fetch, comparing the columns in their order.
SELECT *
FROM raw_flights
WHERE flight_iata IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_iata, dep_time_utc, _fetched_at
    ORDER BY airline_iata DESC, airline_icao DESC, flight_icao DESC, flight_number DESC,
             dep_iata DESC, dep_icao DESC, dep_terminal DESC, dep_gate DESC,
             dep_time DESC, dep_estimated DESC, dep_actual DESC, dep_actual_utc DESC,
             arr_iata DESC, arr_icao DESC, arr_terminal DESC, arr_gate DESC, arr_baggage DESC,
             arr_time DESC, arr_time_utc DESC, arr_estimated DESC, arr_actual DESC, arr_actual_utc DESC,
             cs_airline_iata DESC, cs_flight_iata DESC, status DESC,
             duration DESC, delayed DESC, dep_delayed DESC, arr_delayed DESC,
             aircraft_icao DESC, arr_time_ts DESC, dep_time_ts DESC, live DESC, aircraft DESC, _source DESC
) = 1
