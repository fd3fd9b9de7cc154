SELECT * EXCLUDE (delivery_id, error_count, total_count, availability),
       sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count,
       (sum(total_count) - sum(error_count)) / nullif(sum(total_count), 0) * 100 AS availability,
       count(*) AS merged_facts
FROM availability_delivery_facts
GROUP BY ALL
HAVING count(*) > 1
