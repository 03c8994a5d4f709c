-- uses: monitored_airports, mart_airport_congestion
SELECT mart_airport_congestion.* FROM mart_airport_congestion JOIN monitored_airports ON code = airport_iata
