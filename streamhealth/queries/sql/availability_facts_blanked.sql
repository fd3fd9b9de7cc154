SELECT * FROM availability_delivery_facts
UNION ALL
SELECT delivery_id, component, 0, 0, 0, '', 0, '', '', '', '', 0, 0, 0
FROM availability_delivery_groups
WHERE reject_reason IS NOT NULL
