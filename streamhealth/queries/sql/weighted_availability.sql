SELECT component, c_facility, app_version,
       sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count,
       (sum(total_count) - sum(error_count)) / nullif(sum(total_count), 0) AS availability_ratio
FROM availability_rows
WHERE has_title
GROUP BY ALL
