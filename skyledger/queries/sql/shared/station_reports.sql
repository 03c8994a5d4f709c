-- Each station's reports as fetched last, where those have a known flight category.
-- uses: stg_weather, severity_ranks
SELECT icao_id, obs_timestamp, flight_category, severity
FROM (SELECT DISTINCT ON (icao_id, obs_timestamp) icao_id, obs_timestamp, flight_category
      FROM stg_weather
      WHERE obs_timestamp IS NOT NULL
      ORDER BY fetched_at DESC, flight_category DESC)
JOIN severity_ranks ON category = flight_category
