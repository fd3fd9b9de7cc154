WITH titles AS (
    SELECT component, hour_start, title,
           sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
    FROM usable_rows
    GROUP BY ALL
)
SELECT component, hour_start,
       CAST(row_number() OVER (same_hour ORDER BY total_count DESC, title) AS INT) AS traffic_rank,
       title, error_count, total_count,
       (total_count - error_count) / total_count * 100 AS availability,
       total_count / sum(total_count) OVER same_hour AS traffic_share
FROM titles
WINDOW same_hour AS (PARTITION BY component, hour_start)
QUALIFY traffic_rank <= 10
