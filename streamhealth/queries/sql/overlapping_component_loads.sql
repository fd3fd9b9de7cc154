SELECT d.delivery_id, d.feed, d.component,
       coalesce(sum(row_count), 0)::BIGINT AS rows_read,
       count(*) FILTER (is_fact) AS fact_rows,
       coalesce(sum(errors) FILTER (is_fact), 0)::BIGINT AS error_count
FROM deliveries d
LEFT JOIN (
    SELECT 'availability' AS feed, delivery_id, count(*) AS row_count, sum(error_count) AS errors,
           has_title AND bucket_start IS NOT NULL AND stream_id IS NOT NULL
               AND sum(error_count) IS NOT NULL AND sum(total_count) <> 0 AS is_fact
    FROM availability_rows JOIN deliveries job USING (delivery_id)
    GROUP BY delivery_id, has_title, bucket_start, stream_id, title, c_facility, c_region, host,
             CASE WHEN job.component = 'pillar' THEN app_version END
    UNION ALL
    SELECT 'success', delivery_id, count(*), sum(error_count),
           date_key IS NOT NULL AND stream_id IS NOT NULL AND sum(error_count) IS NOT NULL
               AND sum(success_count) IS NOT NULL AND sum(rate) IS NOT NULL
    FROM success_records
    GROUP BY delivery_id, date_key, hour_key, minute_key, region, host, stream_id
) g ON g.delivery_id = d.delivery_id AND g.feed = d.feed
WHERE d.feed IN ('availability', 'success') AND regexp_full_match(d.component, '[a-z0-9_]+')
  AND EXISTS (SELECT 1 FROM load_schedule s WHERE s.feed = d.feed AND s.component = d.component)
GROUP BY ALL
