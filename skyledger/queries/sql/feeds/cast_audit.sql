-- uses: readable_times
WITH audited AS (
    SELECT 'raw_flights' AS table_name,
           unnest(['dep_time', 'dep_time_utc', 'dep_estimated', 'dep_actual',
                   'arr_time', 'arr_time_utc', 'arr_estimated', 'arr_actual',
                   'duration', 'delayed', 'dep_delayed', 'arr_delayed']) AS column_name
    UNION ALL SELECT 'raw_weather', unnest(['reporttime', 'wspd'])
), raw_values AS (
    SELECT 'raw_flights' AS table_name, *
    FROM (SELECT dep_time, dep_time_utc, dep_estimated, dep_actual, arr_time, arr_time_utc, arr_estimated, arr_actual,
                 duration::TEXT AS duration, delayed, dep_delayed::TEXT AS dep_delayed, arr_delayed::TEXT AS arr_delayed
          FROM raw_flights)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_weather', *
    FROM (SELECT reporttime, wspd::TEXT AS wspd FROM raw_weather)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
), judged AS (
    SELECT table_name, column_name,
           CASE WHEN raw_value IS NULL THEN 'null'
                WHEN raw_value IN ('None', 'nan', '') THEN 'placeholder'
                WHEN regexp_matches(column_name, 'time|estimated|actual') THEN if(clock IS NULL, 'unreadable', 'clean')
                WHEN try_cast(try_cast(raw_value AS DOUBLE) AS INTEGER) IS NULL THEN 'unreadable'
                WHEN try_cast(raw_value AS DOUBLE) % 1 <> 0 THEN 'rounded'
                ELSE 'clean' END AS outcome
    FROM raw_values LEFT JOIN readable_times ON time_text = raw_value
)
SELECT table_name, column_name,
       count(*) FILTER (outcome = 'null') AS null_values,
       count(*) FILTER (outcome = 'placeholder') AS placeholder_values,
       count(*) FILTER (outcome = 'unreadable') AS unreadable_values,
       count(*) FILTER (outcome = 'rounded') AS rounded_values,
       count(*) FILTER (outcome = 'clean') AS clean_values
FROM audited LEFT JOIN judged USING (table_name, column_name)
GROUP BY ALL
