SELECT * EXCLUDE (stream_id, availability)
FROM availability_delivery_groups
WHERE reject_reason IS NOT NULL
