-- uses: current_flights
WITH estimates AS (
    SELECT DISTINCT flight_iata, dep_time_utc, CAST(_fetched_at AS TIMESTAMP) AS made_at,
                    try_cast(arr_delayed AS INTEGER)::BIGINT AS estimate
    FROM raw_flights
    WHERE status IN ('scheduled', 'active') AND estimate IS NOT NULL
)
SELECT airline_iata, floor((epoch_us(arr_scheduled_utc) - epoch_us(made_at)) / 3.6e9)::BIGINT AS lead_hours,
       count(*) AS estimates, avg(estimate - arr_delay_minutes) AS mean_error_minutes,
       avg(abs(estimate - arr_delay_minutes)) AS mean_abs_error_minutes
FROM current_flights f
JOIN estimates e ON e.flight_iata = f.flight_iata AND e.dep_time_utc IS NOT DISTINCT FROM f.dep_time_utc
WHERE flight_status = 'landed' AND arr_delay_minutes IS NOT NULL AND arr_scheduled_utc IS NOT NULL
GROUP BY ALL
