SELECT *
FROM availability_delivery_facts
WHERE delivery_id IN (
    SELECT delivery_id
    FROM deliveries
    WHERE feed = 'availability'
    QUALIFY row_number() OVER (
        PARTITION BY component, export_hour ORDER BY arrived_at DESC, delivery_id DESC) = 1
)
