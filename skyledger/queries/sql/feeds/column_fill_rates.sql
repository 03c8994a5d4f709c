WITH cells AS (
    SELECT 'flights' AS feed, *
    FROM (SELECT date, COLUMNS(* EXCLUDE (_fetched_at, _source, date))::TEXT FROM raw_flights)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (date))))
    UNION ALL
    SELECT 'weather', *
    FROM (SELECT date, COLUMNS(* EXCLUDE (_fetched_at, _source, date))::TEXT FROM raw_weather)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (date))))
    UNION ALL
    SELECT 'positions', *
    FROM (SELECT date, COLUMNS(* EXCLUDE (_fetched_at, _source, date))::TEXT FROM raw_positions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (date))))
), rates AS (
    SELECT feed, date, column_name, count(*) FILTER (cell NOT IN ('None', 'nan', '')) AS filled_rows,
           count(*) AS row_count, 100 * filled_rows / row_count AS filled_pct
    FROM cells
    GROUP BY feed, date, column_name
)
SELECT *, filled_pct - lag(filled_pct) OVER (PARTITION BY feed, column_name ORDER BY date) AS change_points FROM rates
