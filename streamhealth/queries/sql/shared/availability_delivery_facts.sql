SELECT * EXCLUDE (row_count, reject_reason)
FROM availability_delivery_groups
WHERE reject_reason IS NULL
