-- uses: monitored_airports, mart_airport_delays
SELECT mart_airport_delays.* FROM mart_airport_delays JOIN monitored_airports ON code = airport_iata
