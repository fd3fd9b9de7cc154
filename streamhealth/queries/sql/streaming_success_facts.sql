SELECT * FROM success_merged_facts
