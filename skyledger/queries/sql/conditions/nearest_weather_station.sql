-- uses: stg_weather
WITH stations AS (
    SELECT DISTINCT ON (icao_id) icao_id, radians(latitude) AS y, radians(longitude) AS x
    FROM stg_weather
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    ORDER BY fetched_at DESC, latitude DESC, longitude DESC
), centres AS (
    SELECT airport_iata, radians((lat_min + lat_max) / 2) AS y, radians((lon_min + lon_max) / 2) AS x
    FROM airfield_boxes
), in_reach AS (
    SELECT airport_iata, icao_id,
           2 * 6371 * asin(sqrt(sin((s.y - c.y) / 2) ** 2 + cos(s.y) * cos(c.y) * sin((s.x - c.x) / 2) ** 2)) AS km
    FROM centres c JOIN stations s ON s.y BETWEEN c.y - 0.03 AND c.y + 0.03
    WHERE km <= 150
)
SELECT airport_iata, first(r.icao_id ORDER BY km, r.icao_id) AS icao_id, min(km) AS distance_km,
       count(km) AS stations_in_reach
FROM centres LEFT JOIN in_reach r USING (airport_iata)
GROUP BY airport_iata
