-- uses: mart_airport_delays
SELECT * FROM mart_airport_delays
