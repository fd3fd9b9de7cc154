-- Success sums per delivery and bucket, with the reason if they are no fact.
SELECT *,
       CASE WHEN date_key IS NULL THEN 'bad_time'
            WHEN stream_id IS NULL THEN 'bad_stream_id'
            WHEN error_count IS NULL OR success_count IS NULL THEN 'null_count'
            WHEN success_rate IS NULL THEN 'null_rate'
       END AS reject_reason
FROM (
    SELECT * EXCLUDE (error_count, success_count, rate, time_text), count(*) AS row_count,
           sum(error_count)::BIGINT AS error_count, sum(success_count)::BIGINT AS success_count,
           sum(rate) * 100 AS success_rate
    FROM success_records
    GROUP BY ALL
)
