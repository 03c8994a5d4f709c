-- uses: monitored_airports, mart_weather_impact
SELECT mart_weather_impact.* FROM mart_weather_impact JOIN monitored_airports ON code = airport_iata
