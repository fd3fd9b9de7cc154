SELECT delivery_id,
       regexp_matches(file_name, '2020_02_29_|2020_03_01_|2020_03_03_') AS expired,
       CASE WHEN expired THEN 0 ELSE coalesce(feed_rows, 0) END AS archived_rows,
       coalesce(facts, 0) AS fact_rows, coalesce(total, 0)::BIGINT AS fact_total
FROM deliveries
LEFT JOIN (
    SELECT delivery_id, count(*) AS feed_rows FROM availability_feed GROUP BY ALL
) USING (delivery_id)
LEFT JOIN (
    SELECT delivery_id, count(*) AS facts, sum(total_count) AS total
    FROM availability_delivery_facts
    GROUP BY ALL
) USING (delivery_id)
WHERE feed = 'availability'
