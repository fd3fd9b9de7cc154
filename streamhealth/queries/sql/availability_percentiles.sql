WITH cells AS (
    SELECT component, utc_date, sum(error_count) AS errors,
           (sum(total_count) - sum(error_count)) / sum(total_count) * 100 AS pct
    FROM usable_rows
    GROUP BY component, utc_date, title, host, bucket_start
), days AS (
    SELECT component, utc_date, count(*) AS n, list(pct ORDER BY pct) AS sorted,
           count(*) FILTER (errors = 0) AS perfect_cells
    FROM cells
    GROUP BY ALL
)
SELECT component, utc_date, n AS cell_count, sorted[1] AS worst,
       sorted[(n + 99) // 100] AS p01, sorted[(n * 5 + 99) // 100] AS p05,
       sorted[(n * 25 + 99) // 100] AS p25, sorted[(n * 50 + 99) // 100] AS p50, perfect_cells
FROM days
