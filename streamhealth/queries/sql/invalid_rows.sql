SELECT feed, delivery_id, component, time_text, host, stream_id,
       CASE WHEN date_key IS NULL THEN 'bad_time'
            WHEN stream_id IS NULL THEN 'bad_stream_id'
            WHEN error_count IS NULL OR other_count IS NULL THEN 'null_count'
            WHEN rate IS NULL THEN 'null_rate'
       END AS reject_reason
FROM (
    SELECT 'availability' AS feed, *, total_count AS other_count, error_free AS rate
    FROM availability_records
    UNION ALL BY NAME
    SELECT 'success' AS feed, *, success_count AS other_count FROM success_records
)
WHERE reject_reason IS NOT NULL
