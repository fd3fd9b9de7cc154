WITH contents AS (
    SELECT delivery_id, count(*) AS row_count,
           list_sort(list(to_json([component, time_text, title, c_facility, c_region, host,
                                   app_version, error_count::TEXT, total_count::TEXT,
                                   availability_pct::TEXT])::TEXT)) AS content
    FROM availability_feed
    GROUP BY delivery_id
)
SELECT delivery_id, min(delivery_id) OVER (PARTITION BY content) AS original_id, row_count
FROM contents
QUALIFY delivery_id <> original_id
