WITH buckets AS (
    SELECT component, c_facility, bucket_start, sum(error_count) AS errors, sum(total_count) AS total
    FROM usable_rows
    GROUP BY ALL
), burns AS (
    SELECT component, c_facility, bucket_start, 1000 * errors / total AS burn_15m,
           1000 * sum(errors) OVER one_hour / sum(total) OVER one_hour AS burn_1h,
           1000 * sum(errors) OVER six_hours / sum(total) OVER six_hours AS burn_6h
    FROM buckets
    WINDOW one_hour AS (PARTITION BY component, c_facility ORDER BY bucket_start
                        RANGE INTERVAL 45 MINUTE PRECEDING),
           six_hours AS (PARTITION BY component, c_facility ORDER BY bucket_start
                         RANGE INTERVAL 345 MINUTE PRECEDING)
)
SELECT *, CASE WHEN burn_15m > 14 AND burn_1h > 14 THEN 'page'
               WHEN burn_1h > 6 AND burn_6h > 6 THEN 'ticket'
          END AS severity
FROM burns
WHERE severity IS NOT NULL
