-- uses: monitored_airports
SELECT raw_weather.* FROM raw_weather JOIN monitored_airports ON 'K' || code = icaoid
