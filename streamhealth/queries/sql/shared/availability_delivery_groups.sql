-- Availability sums per delivery and bucket, with the reason if they are no fact.
SELECT *,
       (total_count - error_count) / nullif(total_count, 0) * 100 AS availability,
       CASE WHEN date_key IS NULL THEN 'bad_time'
            WHEN stream_id IS NULL THEN 'bad_stream_id'
            WHEN error_count IS NULL OR total_count IS NULL THEN 'null_count'
            WHEN total_count = 0 THEN 'null_rate'
       END AS reject_reason
FROM (
    SELECT * EXCLUDE (error_count, total_count, error_free, time_text), count(*) AS row_count,
           sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
    FROM availability_records
    GROUP BY ALL
)
