SELECT * FROM availability_merged_facts
