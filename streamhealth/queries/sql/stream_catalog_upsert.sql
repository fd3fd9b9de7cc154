SELECT stream_id,
       first(title ORDER BY export_hour DESC, title) FILTER (title IS NOT NULL) AS current_title,
       count(DISTINCT title) AS title_count,
       min(export_hour) AS first_hour, max(export_hour) AS last_hour,
       count(title) AS availability_rows, count(*) - count(title) AS success_rows
FROM (
    SELECT delivery_id, stream_id, title FROM availability_rows WHERE has_title
    UNION ALL
    SELECT delivery_id, stream_id, NULL FROM success_feed
)
JOIN deliveries USING (delivery_id)
WHERE stream_id IS NOT NULL
GROUP BY stream_id
