-- The availability rows that facts are made of, under the facts' column names.
SELECT delivery_id, component,
       CAST(strftime(bucket_start, '%Y%m%d') AS INT) AS date_key,
       CAST(hour(bucket_start) AS INT) AS hour_key,
       CAST(minute(bucket_start) AS INT) AS minute_key,
       title AS stream_name, stream_id, c_facility AS facility, c_region AS region, host, version,
       CAST(error_count AS BIGINT) AS error_count, CAST(total_count AS BIGINT) AS total_count,
       availability_pct AS error_free, time_text
FROM availability_rows
WHERE has_title
