SELECT component, region AS c_region, stream_id, date_key, count(*) AS row_count,
       sum(error_count)::BIGINT AS error_count, sum(success_count)::BIGINT AS success_count,
       sum(success_count) / nullif(sum(success_count + error_count), 0) * 100 AS success_pct,
       avg(rate) * 100 AS reported_pct
FROM success_records
WHERE date_key IS NOT NULL AND stream_id IS NOT NULL AND error_count + success_count IS NOT NULL
GROUP BY ALL
