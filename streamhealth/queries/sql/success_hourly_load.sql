SELECT * EXCLUDE (row_count, reject_reason)
FROM success_delivery_groups
WHERE reject_reason IS NULL
  AND delivery_id IN (SELECT delivery_id FROM deliveries WHERE feed = 'success')
