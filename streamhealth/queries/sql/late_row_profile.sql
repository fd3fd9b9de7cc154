WITH counted AS (
    SELECT r.feed, r.component,
           date_diff('hour', date_trunc('hour', moment), date_trunc('hour', export_hour)) AS hours_late,
           count(*) AS row_count
    FROM (
        SELECT 'availability' AS feed, component, delivery_id, event_time AS moment
        FROM availability_rows
        UNION ALL
        SELECT 'success', component, delivery_id, utc_minute FROM success_rows
    ) r
    JOIN deliveries USING (delivery_id)
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(row_count) OVER (PARTITION BY feed, component ORDER BY hours_late)
           / sum(row_count) OVER (PARTITION BY feed, component) AS cumulative_share
FROM counted
