WITH versions AS (
    SELECT utc_date, app_version, count(DISTINCT host) AS host_count,
           sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
    FROM usable_rows
    WHERE component = 'pillar'
    GROUP BY ALL
)
SELECT *, (total_count - error_count) / total_count * 100 AS availability,
       total_count / sum(total_count) OVER (PARTITION BY utc_date) AS traffic_share,
       sum(total_count - error_count) OVER others / sum(total_count) OVER others * 100
           AS others_availability,
       error_count / total_count
           / nullif(sum(error_count) OVER others / sum(total_count) OVER others, 0) AS error_ratio
FROM versions
WINDOW others AS (PARTITION BY utc_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
