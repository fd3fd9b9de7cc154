SELECT r.component, CAST(export_hour AS DATE) AS export_date, count(*) AS row_count,
       count(*) FILTER (event_time IS NULL) AS bad_time,
       count(*) FILTER (NOT has_title) AS short_title,
       count(*) FILTER (has_title AND stream_id IS NULL) AS bad_stream_id,
       count(*) FILTER (
           nullif(c_facility, '') || nullif(c_region, '') || nullif(host, '') IS NULL
       ) AS missing_place,
       count(*) FILTER (error_count IS NULL OR total_count IS NULL) AS null_count,
       count(*) FILTER (total_count = 0) AS zero_total,
       count(*) FILTER (
           error_count < 0 OR total_count < 0 OR error_count > total_count
       ) AS impossible_count,
       count(*) - count(DISTINCT (delivery_id, time_text, title, c_facility, c_region, host,
                                  app_version, error_count, total_count, availability_pct)
       ) AS repeated_rows
FROM availability_rows r LEFT JOIN deliveries USING (delivery_id)
GROUP BY ALL
