SELECT * EXCLUDE (component, availability), availability AS error_free
FROM availability_merged_facts
WHERE component = 'pillar'
