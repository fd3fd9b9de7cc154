SELECT component, date_key, hour_key, minute_key, region, host, stream_id, count(*) AS row_count,
       sum(error_count)::BIGINT AS error_count, sum(success_count)::BIGINT AS success_count,
       sum(rate) AS rate_sum
FROM success_records
GROUP BY ALL
