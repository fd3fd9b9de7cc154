-- The files that lie directly in a feed's archive.
SELECT file_path, split_part(file_path, '/', 2) AS feed, split_part(file_path, '/', 4) AS name,
       size_bytes
FROM archive_listing
WHERE NOT is_dir AND regexp_full_match(file_path, '/(availability|success)/archive/[^/]*')
