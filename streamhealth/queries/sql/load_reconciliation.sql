WITH outcomes AS (
    SELECT delivery_id, 'filtered' AS outcome, 1 AS row_count, total_count
    FROM availability_rows
    WHERE NOT has_title
    UNION ALL
    SELECT delivery_id, CASE WHEN reject_reason IS NULL THEN 'loaded' ELSE 'rejected' END,
           row_count, total_count
    FROM availability_delivery_groups
)
SELECT delivery_id,
       sum(row_count)::BIGINT AS rows_in,
       coalesce(sum(row_count) FILTER (outcome = 'filtered'), 0)::BIGINT AS rows_filtered,
       coalesce(sum(row_count) FILTER (outcome = 'rejected'), 0)::BIGINT AS rows_rejected,
       coalesce(sum(row_count) FILTER (outcome = 'loaded'), 0)::BIGINT AS rows_loaded,
       coalesce(sum(total_count), 0)::BIGINT AS total_in,
       coalesce(sum(total_count) FILTER (outcome = 'filtered'), 0)::BIGINT AS total_filtered,
       coalesce(sum(total_count) FILTER (outcome = 'rejected'), 0)::BIGINT AS total_rejected,
       coalesce(sum(total_count) FILTER (outcome = 'loaded'), 0)::BIGINT AS total_loaded
FROM outcomes
GROUP BY delivery_id
