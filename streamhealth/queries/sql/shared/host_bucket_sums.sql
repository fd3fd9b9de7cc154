SELECT component, host, bucket_start,
       sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
FROM usable_rows
WHERE host IS NOT NULL
GROUP BY ALL
