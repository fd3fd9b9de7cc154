SELECT component, c_region, span_start, span_start + INTERVAL 1 HOUR AS span_end,
       count(*) AS row_count,
       sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count,
       sum(total_count - error_count) / sum(total_count) * 100 AS availability
FROM (SELECT *, bucket_start - to_minutes(unnest([0, 15, 30, 45])) AS span_start FROM usable_rows)
GROUP BY ALL
