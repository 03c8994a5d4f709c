-- Every saved response with its outcome and the records in its list.
WITH responses AS (
    SELECT 'flights' AS feed, fetched_at, http_status, body, 'OBJECT' AS body_type, 'OBJECT' AS record_type
    FROM schedule_payloads
    UNION ALL SELECT 'weather', fetched_at, http_status, body, 'ARRAY', 'OBJECT' FROM metar_payloads
    UNION ALL SELECT 'positions', fetched_at, http_status, body, 'OBJECT', 'ARRAY' FROM state_payloads
), documents AS (
    SELECT *, try_cast(body AS JSON) AS document FROM responses
), listed AS (
    SELECT *, list_filter(CASE feed WHEN 'flights' THEN json_extract(document, '$.response[*]')
                                    WHEN 'weather' THEN json_extract(document, '$[*]')
                                    ELSE json_extract(document, '$.states[*]') END,
                          lambda element: json_type(element) = record_type) AS records
    FROM documents
)
SELECT feed, fetched_at, records,
       CASE WHEN (http_status BETWEEN 200 AND 299) IS NOT TRUE THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM body_type THEN 'malformed'
            WHEN feed = 'flights' AND list_contains(json_keys(document), 'error') THEN 'api_error'
            WHEN len(records) > 0 THEN 'ok'
            ELSE 'empty' END AS outcome
FROM listed
