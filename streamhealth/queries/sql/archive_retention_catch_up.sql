WITH dated AS (
    SELECT file_path, feed, size_bytes,
           min(try_cast(replace(substr(name, start, 10), '_', '-') AS DATE)) AS archive_date
    FROM archived_files, generate_series(1, length(name)) AS starts(start)
    WHERE regexp_full_match(substr(name, start, 11), '\d{4}_\d\d_\d\d_')
      AND substr(name, start, 4) <> '0000'
    GROUP BY ALL
)
SELECT file_path, feed, archive_date,
       CAST(DATE '2020-03-07' - archive_date AS INT) AS days_overdue, size_bytes
FROM dated
WHERE archive_date <= DATE '2020-03-07'
