-- uses: payload_records
WITH fields AS (
    SELECT _fetched_at AS fetched_at, record, run_records, unnest(json_keys(record)) AS field_name
    FROM (SELECT *, count(*) OVER (PARTITION BY _fetched_at) AS run_records FROM payload_records WHERE feed = 'flights')
), counted AS (
    SELECT fetched_at, field_name,
           count(*) FILTER (kind = 'VARCHAR') AS string_values,
           count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
           count(*) FILTER (kind = 'BOOLEAN') AS boolean_values,
           count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS nested_values,
           max(run_records) - count(*) FILTER (kind <> 'NULL') AS null_values
    FROM (SELECT *, json_type(record, '/' || field_name) AS kind FROM fields)
    GROUP BY fetched_at, field_name
)
SELECT *, field_name IN ('live', 'aircraft')
          OR sign(string_values) + sign(boolean_values) + sign(nested_values) + sign(number_values + null_values) > 1
          AS coerced
FROM counted
