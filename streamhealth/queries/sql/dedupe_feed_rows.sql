SELECT f.component, time_text, title, c_facility, c_region, host, app_version,
       delivery_id, error_count, total_count, count(*) OVER measurement AS copies
FROM availability_feed f LEFT JOIN deliveries USING (delivery_id)
WINDOW measurement AS (
    PARTITION BY f.component, time_text, title, c_facility, c_region, host, app_version)
QUALIFY row_number() OVER (
    measurement ORDER BY arrived_at DESC NULLS LAST, delivery_id DESC,
                         total_count DESC NULLS LAST, error_count DESC NULLS LAST) = 1
