-- uses: readable_times
SELECT icaoid AS icao_id, make_timestamp(obstime * 1000000) AS obs_timestamp, clock AS report_time,
       temp AS temp_c, dewp AS dewpoint_c, wdir AS wind_dir,
       try_cast(wspd AS INTEGER) AS wind_speed_knots, CAST(NULL AS INTEGER) AS wind_gust_knots,
       visib AS visibility, wxstring AS weather_phenomena, cover AS sky_cover, clouds AS cloud_layers,
       fltcat AS flight_category, altim AS altimeter_hpa, slp AS sea_level_pressure_hpa,
       lat AS latitude, lon AS longitude, name AS station_name, rawob AS raw_observation,
       CAST(_fetched_at AS TIMESTAMP) AS fetched_at, _source AS source
FROM raw_weather LEFT JOIN readable_times ON time_text = reporttime
WHERE icaoid IS NOT NULL
