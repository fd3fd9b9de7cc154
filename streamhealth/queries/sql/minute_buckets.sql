SELECT component, c_region, CAST(strftime(event_time, '%Y%m%d') AS INT) AS date_key,
       CAST(hour(event_time) AS INT) AS hour_key,
       CAST(minute(event_time) // 7 * 7 AS INT) AS minute_key, count(*) AS row_count,
       sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
FROM availability_rows
WHERE has_title AND event_time IS NOT NULL
GROUP BY ALL
