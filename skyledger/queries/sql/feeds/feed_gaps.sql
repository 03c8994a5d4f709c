WITH runs AS (
    SELECT 'flights' AS feed, 3600 AS seconds, CAST(_fetched_at AS TIMESTAMP) AS started FROM raw_flights
    UNION SELECT 'weather', 1800, CAST(_fetched_at AS TIMESTAMP) FROM raw_weather
    UNION SELECT 'positions', 60, CAST(_fetched_at AS TIMESTAMP) FROM raw_positions
), steps AS (
    SELECT feed, lag(started) OVER (PARTITION BY feed ORDER BY started) AS gap_start, started AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) / (seconds * 1e6) AS periods
    FROM runs
)
SELECT feed, gap_start, gap_end, floor(periods + 0.5)::BIGINT - 1 AS missed_runs FROM steps WHERE periods > 1.5
