SELECT stream_id, bucket_start, total_count AS availability_total,
       (total_count - error_count) / total_count * 100 AS availability,
       failures + successes AS success_total, successes / success_total * 100 AS success_pct,
       CASE WHEN success_total IS NULL THEN 'availability_only'
            WHEN total_count IS NULL THEN 'success_only'
            ELSE 'both'
       END AS presence
FROM stream_bucket_sums
