SELECT c_facility, bucket_start, host,
       sum(error_count) AS errors, sum(total_count) AS total, errors * 100 > total AS degraded
FROM usable_rows
WHERE host IS NOT NULL AND c_facility IS NOT NULL
GROUP BY c_facility, bucket_start, host
