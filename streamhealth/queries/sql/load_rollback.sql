SELECT delivery_id,
       arrived_at < TIMESTAMP '2020-03-05' AND component = 'pillar'
           AND export_hour >= TIMESTAMP '2020-03-03' AS withdrawn,
       CASE WHEN withdrawn THEN 0 ELSE coalesce(facts, 0) END AS fact_rows,
       CASE WHEN withdrawn THEN 0 ELSE coalesce(rejects, 0) END AS rejected_groups,
       CASE WHEN withdrawn THEN 0 ELSE coalesce(feed_rows, 0) END AS archived_rows,
       CASE WHEN withdrawn THEN coalesce(facts, 0) ELSE 0 END AS removed_facts
FROM deliveries
LEFT JOIN (
    SELECT delivery_id, count(*) AS feed_rows FROM availability_feed GROUP BY ALL
) USING (delivery_id)
LEFT JOIN (
    SELECT delivery_id, count(*) - count(reject_reason) AS facts, count(reject_reason) AS rejects
    FROM availability_delivery_groups
    GROUP BY ALL
) USING (delivery_id)
WHERE feed = 'availability'
