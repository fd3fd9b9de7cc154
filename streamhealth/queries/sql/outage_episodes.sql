WITH degraded AS (
    SELECT component, title, bucket_start, sum(error_count) AS errors, sum(total_count) AS total,
           bucket_start - to_minutes(
               15 * row_number() OVER (PARTITION BY component, title ORDER BY bucket_start)) AS run
    FROM usable_rows
    GROUP BY component, title, bucket_start
    HAVING errors * 100 > total
), outages AS (
    SELECT component, title, min(bucket_start) AS started_at,
           max(bucket_start) + INTERVAL 15 MINUTE AS ended_at, 15 * count(*) AS duration_minutes,
           sum(errors)::BIGINT AS error_count, sum(total)::BIGINT AS total_count,
           min((total - errors) / total * 100) AS worst_availability
    FROM degraded
    GROUP BY component, title, run
)
SELECT *, date_diff('minute', lag(ended_at) OVER (PARTITION BY component, title ORDER BY started_at),
                    started_at) AS minutes_since_previous
FROM outages
