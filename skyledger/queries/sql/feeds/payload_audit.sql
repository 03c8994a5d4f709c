-- uses: judged_payloads
SELECT feed, CAST(fetched_at[:10] AS DATE) AS fetch_date, outcome, count(*) AS payloads,
       sum(if(outcome = 'ok', len(records), 0))::BIGINT AS records
FROM judged_payloads
GROUP BY 1, 2, 3
