-- Success facts over all deliveries.
SELECT * EXCLUDE (delivery_id, error_count, success_count, rate, time_text),
       sum(error_count)::BIGINT AS error_count, sum(success_count)::BIGINT AS success_count,
       sum(rate) * 100 AS success_rate
FROM success_records
WHERE date_key IS NOT NULL AND stream_id IS NOT NULL
GROUP BY ALL
HAVING count(error_count) > 0 AND count(success_count) > 0 AND count(rate) > 0
