SELECT title, hour_start, count(*) AS component_count,
       product(ratio) * 100 AS combined_availability,
       first(component ORDER BY ratio, component) AS weakest_component,
       min(ratio) * 100 AS weakest_availability
FROM (
    SELECT title, hour_start, component,
           (sum(total_count) - sum(error_count)) / sum(total_count) AS ratio
    FROM usable_rows
    GROUP BY ALL
)
GROUP BY ALL
