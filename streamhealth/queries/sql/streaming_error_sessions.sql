WITH heavy AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER in_order > INTERVAL 20 MINUTE, true) AS starts
    FROM usable_rows
    WHERE host IS NOT NULL AND error_count::BIGINT * 100 > total_count
    WINDOW in_order AS (PARTITION BY component, host ORDER BY event_time)
)
SELECT component, host, min(event_time) AS first_at, max(event_time) AS last_at,
       count(*) AS row_count,
       sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY component, host ORDER BY event_time) AS burst
    FROM heavy
)
GROUP BY component, host, burst
