SELECT CASE WHEN utc_date = DATE '2020-03-01' THEN 'today' ELSE 'yesterday' END AS day_label,
       delivery_id, component, time_text, title, host, error_count, total_count
FROM availability_rows
WHERE utc_date IN (DATE '2020-03-01', DATE '2020-02-29')
