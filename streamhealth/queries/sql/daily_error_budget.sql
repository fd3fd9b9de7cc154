WITH days AS (
    SELECT component, title, utc_date,
           sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
    FROM usable_rows
    GROUP BY ALL
), months AS (
    SELECT *, (sum(error_count) OVER so_far)::BIGINT AS month_errors,
           (sum(total_count) OVER so_far)::BIGINT AS month_total,
           1000 * month_errors / month_total AS budget_used,
           1000 * month_errors > month_total AS breached
    FROM days
    WINDOW so_far AS (PARTITION BY component, title, date_trunc('month', utc_date) ORDER BY utc_date)
)
SELECT *, min(utc_date) FILTER (breached) OVER (
              PARTITION BY component, title, date_trunc('month', utc_date) ORDER BY utc_date
          ) AS first_breach_date
FROM months
