-- Every time text in the raw tables that is valid ISO, with its wall clock.
SELECT time_text,
       try_cast(regexp_extract(time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?') AS TIMESTAMP) AS clock
FROM (SELECT unnest([dep_time, dep_time_utc, dep_estimated, dep_actual, dep_actual_utc,
                     arr_time, arr_time_utc, arr_estimated, arr_actual, arr_actual_utc]) AS time_text
      FROM raw_flights
      UNION SELECT reporttime FROM raw_weather)
WHERE regexp_full_match(time_text,
          ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?( ?(Z|[+-]\d\d(:?\d\d)?))? *')
  AND clock IS NOT NULL
