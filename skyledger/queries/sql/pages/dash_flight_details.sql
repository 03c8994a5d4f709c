-- uses: monitored_airports, mart_flight_details
SELECT mart_flight_details.* FROM mart_flight_details JOIN monitored_airports ON code = arr_iata
