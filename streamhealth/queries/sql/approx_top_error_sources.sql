SELECT component, title,
       (sum(sum(error_count)) OVER (PARTITION BY component))::BIGINT AS component_errors,
       sum(error_count)::BIGINT AS approx_errors
FROM availability_rows
WHERE has_title AND error_count > 0
GROUP BY component, title
QUALIFY approx_errors * 100 >= component_errors
