-- The success rows under the facts' column names.
SELECT delivery_id, component,
       CAST(strftime(local_bucket, '%Y%m%d') AS INT) AS date_key,
       CAST(hour(local_bucket) AS INT) AS hour_key,
       CAST(minute(local_bucket) AS INT) AS minute_key,
       c_region AS region, host, stream_id,
       CAST(failures AS BIGINT) AS error_count, CAST(successes AS BIGINT) AS success_count,
       success_rate AS rate, time_text
FROM success_rows
