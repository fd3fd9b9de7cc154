SELECT delivery_id, date_key, hour_key, minute_key, count(*) AS row_count
FROM success_records
GROUP BY ALL
