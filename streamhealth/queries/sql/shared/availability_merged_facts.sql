-- Availability facts over all deliveries.
SELECT *, (total_count - error_count) / total_count * 100 AS availability
FROM (
    SELECT * EXCLUDE (delivery_id, error_count, total_count, error_free, time_text),
           sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
    FROM availability_records
    GROUP BY ALL
)
WHERE date_key IS NOT NULL AND stream_id IS NOT NULL
  AND error_count IS NOT NULL AND total_count <> 0
