SELECT * FROM availability_delivery_facts WHERE date_key NOT BETWEEN 20200229 AND 20200302
UNION ALL BY NAME
SELECT * FROM availability_merged_facts WHERE date_key BETWEEN 20200229 AND 20200302
