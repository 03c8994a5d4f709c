-- uses: payload_records
WITH texts AS (
    SELECT unnest(json_transform(record, '{
        "airline_iata": "TEXT", "airline_icao": "TEXT", "flight_iata": "TEXT", "flight_icao": "TEXT",
        "flight_number": "TEXT", "dep_iata": "TEXT", "dep_icao": "TEXT", "dep_terminal": "TEXT", "dep_gate": "TEXT",
        "dep_time": "TEXT", "dep_time_utc": "TEXT", "dep_estimated": "TEXT", "dep_actual": "TEXT",
        "dep_actual_utc": "TEXT", "arr_iata": "TEXT", "arr_icao": "TEXT", "arr_terminal": "TEXT", "arr_gate": "TEXT",
        "arr_baggage": "TEXT", "arr_time": "TEXT", "arr_time_utc": "TEXT", "arr_estimated": "TEXT",
        "arr_actual": "TEXT", "arr_actual_utc": "TEXT", "cs_airline_iata": "TEXT", "cs_flight_iata": "TEXT",
        "status": "TEXT", "duration": "DOUBLE", "delayed": "TEXT", "dep_delayed": "DOUBLE", "arr_delayed": "DOUBLE",
        "aircraft_icao": "TEXT", "arr_time_ts": "BIGINT", "dep_time_ts": "BIGINT", "live": "TEXT", "aircraft": "TEXT"
    }')), _fetched_at, 'airlabs' AS _source, date
    FROM payload_records
    WHERE feed = 'flights'
)
SELECT * REPLACE (if(isfinite(duration), duration, NULL) AS duration,
                  if(isfinite(dep_delayed), dep_delayed, NULL) AS dep_delayed,
                  if(isfinite(arr_delayed), arr_delayed, NULL) AS arr_delayed)
FROM texts
