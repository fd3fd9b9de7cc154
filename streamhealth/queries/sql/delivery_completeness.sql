WITH expected AS (
    SELECT *, unnest((
        SELECT generate_series(date_trunc('hour', min(export_hour)),
                               date_trunc('hour', max(export_hour)), INTERVAL 1 HOUR)
        FROM deliveries
    )) AS export_hour
    FROM load_schedule
), carried AS (
    SELECT 'availability' AS feed, delivery_id FROM availability_feed
    UNION ALL
    SELECT 'success', delivery_id FROM success_feed
)
SELECT e.component, e.feed, e.export_hour,
       count(DISTINCT d.delivery_id) AS delivery_count, count(c.delivery_id) AS row_count,
       min(arrived_at) AS first_arrival,
       CASE WHEN delivery_count = 0 THEN 'missing'
            WHEN row_count = 0 THEN 'empty'
            WHEN first_arrival > e.export_hour + to_minutes(60 + run_minute + 15) THEN 'late'
            ELSE 'ok'
       END AS status
FROM expected e
LEFT JOIN deliveries d
    ON (d.feed, d.component, date_trunc('hour', d.export_hour)) = (e.feed, e.component, e.export_hour)
LEFT JOIN carried c ON c.feed = d.feed AND c.delivery_id = d.delivery_id
GROUP BY e.component, e.feed, e.export_hour, run_minute
