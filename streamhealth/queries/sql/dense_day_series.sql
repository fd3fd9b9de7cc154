WITH slots AS (
    SELECT component, host, day,
           unnest(generate_series(day, day + INTERVAL 1425 MINUTE, INTERVAL 15 MINUTE)) AS bucket_start
    FROM (SELECT DISTINCT component, host, bucket_start::DATE::TIMESTAMP AS day FROM host_bucket_sums)
)
SELECT component, host, bucket_start,
       coalesce(s.error_count, 0) AS error_count, coalesce(s.total_count, 0) AS total_count,
       (s.total_count - s.error_count) / s.total_count * 100 AS availability,
       last_value(availability IGNORE NULLS) OVER (
           PARTITION BY component, host, day ORDER BY bucket_start) AS last_availability
FROM slots LEFT JOIN host_bucket_sums s USING (component, host, bucket_start)
