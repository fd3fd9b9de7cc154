SELECT * EXCLUDE (delivery_id, error_count, total_count, error_free, time_text),
       sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count,
       (sum(total_count) - sum(error_count)) / sum(total_count) * 100 AS availability,
       count(DISTINCT delivery_id) AS delivery_count
FROM availability_records
WHERE date_key IS NOT NULL AND stream_id IS NOT NULL
  AND delivery_id IN (SELECT delivery_id FROM deliveries WHERE feed = 'availability')
GROUP BY ALL
HAVING count(error_count) > 0 AND sum(total_count) <> 0
