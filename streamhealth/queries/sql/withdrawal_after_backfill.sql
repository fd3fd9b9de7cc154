-- The facts as if the withdrawn deliveries had never come.
WITH remaining AS (
    SELECT delivery_id
    FROM deliveries
    WHERE feed = 'availability'
      AND NOT (component = 'pillar' AND export_hour >= TIMESTAMP '2020-03-02 12:00:00')
), backfilled AS (
    SELECT * EXCLUDE (delivery_id, error_count, total_count, error_free, time_text),
           sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
    FROM availability_records SEMI JOIN remaining USING (delivery_id)
    WHERE date_key BETWEEN 20200229 AND 20200302
    GROUP BY ALL
)
SELECT *
FROM availability_delivery_facts SEMI JOIN remaining USING (delivery_id)
WHERE date_key NOT BETWEEN 20200229 AND 20200302
UNION ALL BY NAME
SELECT *, (total_count - error_count) / total_count * 100 AS availability
FROM backfilled
WHERE stream_id IS NOT NULL AND error_count IS NOT NULL AND total_count <> 0
