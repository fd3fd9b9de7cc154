SELECT * EXCLUDE (success_rate) FROM success_delivery_groups WHERE reject_reason IS NOT NULL
