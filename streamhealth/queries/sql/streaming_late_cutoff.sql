WITH marked AS (
    SELECT u.*, arrived_at > bucket_start + INTERVAL 195 MINUTE AS late
    FROM usable_rows u JOIN deliveries USING (delivery_id)
)
SELECT component, bucket_start,
       coalesce(sum(error_count) FILTER (NOT late), 0)::BIGINT AS error_count,
       coalesce(sum(total_count) FILTER (NOT late), 0)::BIGINT AS total_count,
       sum(total_count - error_count) FILTER (NOT late) / sum(total_count) FILTER (NOT late) * 100
           AS availability,
       count(*) FILTER (late) AS late_rows,
       coalesce(sum(total_count) FILTER (late), 0)::BIGINT AS late_total
FROM marked
GROUP BY component, bucket_start
