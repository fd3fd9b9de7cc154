-- The availability rows that analyses use.
SELECT *
FROM availability_rows
WHERE has_title AND event_time IS NOT NULL
  AND total_count > 0 AND error_count BETWEEN 0 AND total_count
