-- uses: judged_payloads
SELECT feed, unnest(records) AS record, fetched_at AS _fetched_at, CAST(fetched_at[:10] AS DATE) AS date
FROM judged_payloads
WHERE outcome = 'ok'
