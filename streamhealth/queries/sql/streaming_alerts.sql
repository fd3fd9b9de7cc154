-- A bucket above the upper limit leads to the next one below the lower limit; the first of those
-- that share it opens the alert.
WITH closings AS (
    SELECT *, min(bucket_start) FILTER (error_count * 200 < total_count) OVER (
                  PARTITION BY component, host ORDER BY bucket_start
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at
    FROM host_bucket_sums
), alerts AS (
    SELECT component, host, min(bucket_start) AS opened_at, closed_at
    FROM closings
    WHERE error_count * 50 > total_count
    GROUP BY ALL
)
SELECT component, host, opened_at, closed_at, count(*) AS bucket_count,
       sum(error_count)::BIGINT AS error_count
FROM alerts JOIN host_bucket_sums USING (component, host)
WHERE bucket_start >= opened_at AND (closed_at IS NULL OR bucket_start < closed_at)
GROUP BY ALL
