-- uses: stg_weather
WITH measured AS (
    SELECT icao_id, obs_timestamp, flight_category,
           list_min([layer.base FOR layer IN cloud_layers IF layer.cover IN ('BKN', 'OVC', 'OVX')]) AS ceiling_ft,
           if(regexp_full_match(visibility, '\d+(\.\d+)?\+?'), try_cast(rtrim(visibility, '+') AS DOUBLE), NULL)
               AS visibility_miles,
           [regexp_extract(token, 'G(\d+)', 1)
            FOR token IN tokens[:coalesce(list_position(tokens, 'RMK'), len(tokens))]
            IF regexp_full_match(token, '(\d{3}|VRB)\d{2,3}G\d{2,3}KT')][1]::INTEGER AS wind_gust_knots
    FROM (SELECT *, string_split(raw_observation, ' ') AS tokens FROM stg_weather)
)
SELECT *, CASE WHEN ceiling_ft < 500 OR visibility_miles < 1 THEN 'LIFR'
               WHEN ceiling_ft < 1000 OR visibility_miles < 3 THEN 'IFR'
               WHEN ceiling_ft <= 3000 OR visibility_miles <= 5 THEN 'MVFR'
               WHEN coalesce(ceiling_ft, visibility_miles) IS NOT NULL THEN 'VFR' END AS derived_category
FROM measured
