SELECT delivery_id, CAST(strftime(bucket_start, '%Y%m%d') AS INT) AS date_key,
       CAST(hour(bucket_start) AS INT) AS hour_key, CAST(minute(bucket_start) AS INT) AS minute_key,
       count(*) AS row_count
FROM availability_rows
GROUP BY ALL
