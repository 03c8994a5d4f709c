-- uses: payload_records
SELECT record ->> 'icaoId' AS icaoid, try_cast(record ->> 'obsTime' AS BIGINT) AS obstime,
       record ->> 'reportTime' AS reporttime,
       try_cast(record ->> 'temp' AS DOUBLE) AS temp, try_cast(record ->> 'dewp' AS DOUBLE) AS dewp,
       record ->> 'wdir' AS wdir, try_cast(record ->> 'wspd' AS DOUBLE) AS wspd,
       record ->> 'visib' AS visib, record ->> 'wxString' AS wxstring, record ->> 'cover' AS cover,
       json_transform(json_extract(record, 'clouds'), '[{"cover": "TEXT", "base": "BIGINT"}]') AS clouds,
       record ->> 'fltCat' AS fltcat,
       try_cast(record ->> 'altim' AS DOUBLE) AS altim, try_cast(record ->> 'slp' AS DOUBLE) AS slp,
       try_cast(record ->> 'lat' AS DOUBLE) AS lat, try_cast(record ->> 'lon' AS DOUBLE) AS lon,
       record ->> 'name' AS name, record ->> 'rawOb' AS rawob, _fetched_at, 'noaa_metar' AS _source, date
FROM payload_records
WHERE feed = 'weather'
