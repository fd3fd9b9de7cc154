SELECT DISTINCT * EXCLUDE (delivery_id) FROM availability_feed
