SELECT component, date_key, hour_key, minute_key, stream_name, facility, region, host,
       count(*) AS row_count,
       sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count,
       (sum(total_count) - sum(error_count)) / nullif(sum(total_count), 0) AS availability_ratio
FROM availability_records
WHERE component <> 'pillar'
GROUP BY ALL
