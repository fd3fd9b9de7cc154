SELECT delivery_id,
       CASE WHEN arrived_at < TIMESTAMP '2020-03-03' THEN 1
            WHEN arrived_at < TIMESTAMP '2020-03-05' THEN 2
            WHEN arrived_at < TIMESTAMP '2020-03-07' THEN 3
            ELSE 4
       END AS run_number,
       coalesce(feed_rows, 0) AS rows_read,
       count(row_count) FILTER (reject_reason IS NULL) AS fact_rows,
       count(*) FILTER (reject_reason = 'bad_time') AS bad_time,
       count(*) FILTER (reject_reason = 'bad_stream_id') AS bad_stream_id,
       count(*) FILTER (reject_reason = 'null_count') AS null_count,
       count(*) FILTER (reject_reason = 'null_rate') AS null_rate
FROM deliveries
LEFT JOIN (
    SELECT delivery_id, count(*) AS feed_rows FROM availability_feed GROUP BY ALL
) USING (delivery_id)
LEFT JOIN availability_delivery_groups USING (delivery_id)
WHERE feed = 'availability'
GROUP BY ALL
