SELECT component, host, bucket_start,
       (sum(total_count) OVER last_hour)::BIGINT AS total_1h,
       sum(total_count - error_count) OVER last_hour / total_1h * 100 AS availability_1h,
       (sum(total_count) OVER last_day)::BIGINT AS total_24h,
       sum(total_count - error_count) OVER last_day / total_24h * 100 AS availability_24h
FROM host_bucket_sums
WINDOW last_hour AS (PARTITION BY component, host ORDER BY bucket_start
                     RANGE INTERVAL 45 MINUTE PRECEDING),
       last_day AS (PARTITION BY component, host ORDER BY bucket_start
                    RANGE INTERVAL 1425 MINUTE PRECEDING)
