-- Each waiting export's header names.
SELECT *, list_transform(names, lambda name: lower(name)) AS lower_names
FROM (
    SELECT file_id, feed, lower(component) AS component,
           list_transform(
               regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS names
    FROM inbox_files
)
