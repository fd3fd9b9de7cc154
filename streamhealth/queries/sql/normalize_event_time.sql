SELECT delivery_id, host, time_text, epoch_ms(event_time) AS epoch_ms,
       strftime(event_time, '%Y-%m-%d') AS date_text,
       CAST(strftime(event_time, '%Y%m%d') AS INT) AS date_key,
       CAST(hour(event_time) AS INT) AS hour_key,
       CAST(minute(event_time) AS INT) AS minute_of_hour,
       CAST(minute(bucket_start) AS INT) AS minute_key
FROM availability_rows
