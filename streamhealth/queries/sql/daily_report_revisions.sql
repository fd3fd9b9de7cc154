SELECT *, lag(availability) OVER (
              PARTITION BY component, title, utc_date ORDER BY published_at) AS previous_availability
FROM (
    SELECT component, title, utc_date, published_at,
           (row_number() OVER runs)::INT AS revision,
           (sum(errors) OVER runs)::BIGINT AS error_count,
           (sum(total) OVER runs)::BIGINT AS total_count,
           (sum(total) OVER runs - sum(errors) OVER runs) / sum(total) OVER runs * 100 AS availability
    FROM (
        SELECT r.component, title, utc_date,
               greatest(utc_date, CAST(arrived_at - INTERVAL 70 MINUTE AS DATE))
                   + INTERVAL 1 DAY + INTERVAL 70 MINUTE AS published_at,
               sum(error_count) AS errors, sum(total_count) AS total
        FROM usable_rows r JOIN deliveries USING (delivery_id)
        GROUP BY ALL
    )
    WINDOW runs AS (PARTITION BY component, title, utc_date ORDER BY published_at)
)
