SELECT * FROM availability_merged_facts WHERE component <> 'pillar'
