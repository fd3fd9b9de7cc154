WITH reports AS (
    SELECT u.*, max(event_time) OVER own AS last_seen_at, max(bucket_start) OVER own AS last_bucket
    FROM usable_rows u JOIN deliveries USING (delivery_id)
    WHERE host IS NOT NULL AND event_time <= arrived_at
    WINDOW own AS (PARTITION BY u.component, host)
), latest AS (
    SELECT component, host, last_seen_at,
           max(app_version) FILTER (event_time = last_seen_at) AS app_version,
           (sum(error_count) FILTER (bucket_start = last_bucket))::BIGINT AS error_count,
           (sum(total_count) FILTER (bucket_start = last_bucket))::BIGINT AS total_count,
           count(*) AS rows_seen
    FROM reports
    GROUP BY ALL
)
SELECT * EXCLUDE (rows_seen),
       CASE WHEN error_count * 100 > total_count THEN 'degraded' ELSE 'healthy' END AS status,
       rows_seen
FROM latest
