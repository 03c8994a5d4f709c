-- uses: dash_airport_delays
SELECT airport_iata, sum(d.total_flights)::BIGINT AS total_flights,
       weighted_avg(d.avg_delay_minutes, d.total_flights) AS avg_delay_minutes,
       100 * sum(cancelled_flights) / sum(d.total_flights) AS cancellation_rate_pct
FROM dash_airport_delays d
GROUP BY airport_iata
