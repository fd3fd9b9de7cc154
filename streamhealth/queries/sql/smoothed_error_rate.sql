SELECT component, host, bucket_start, error_count / total_count AS error_rate,
       list_reduce(
           list(error_count / total_count) OVER (PARTITION BY component, host ORDER BY bucket_start),
           lambda previous, rate: 0.2::DOUBLE * rate + 0.8::DOUBLE * previous
       ) AS smoothed_rate
FROM host_bucket_sums
