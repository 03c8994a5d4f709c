-- uses: current_flights
SELECT flight_iata, dep_time_utc, arr_iata, arr_scheduled_utc, arr_delay_minutes,
       count(*) OVER earlier AS earlier_flights,
       count(*) FILTER (flight_status = 'cancelled') OVER earlier AS earlier_cancelled,
       avg(arr_delay_minutes) OVER earlier AS earlier_avg_delay
FROM current_flights
WHERE arr_iata IS NOT NULL AND arr_scheduled_utc IS NOT NULL
WINDOW earlier AS (PARTITION BY arr_iata ORDER BY arr_scheduled_utc
                   RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
