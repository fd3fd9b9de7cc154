SELECT *
FROM availability_delivery_facts
WHERE delivery_id IN (SELECT delivery_id FROM deliveries WHERE feed = 'availability')
