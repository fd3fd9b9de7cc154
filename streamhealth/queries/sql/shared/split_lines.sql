-- The fields of each non-blank line; empty ones are null.
SELECT file_id, line_text,
       list_transform(
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
       ) AS fields
FROM inbox_lines
WHERE trim(line_text, ' ') <> ''
