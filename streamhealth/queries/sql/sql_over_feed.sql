SELECT component, strftime(local_bucket, '%Y-%m-%d') AS date_text,
       CAST(hour(local_bucket) AS INT) AS hour_key, CAST(minute(local_bucket) AS INT) AS minute_key,
       c_region, host, stream_id,
       CAST(failures AS BIGINT) AS error_count, CAST(successes AS BIGINT) AS success_count,
       success_rate, time_text
FROM success_rows
