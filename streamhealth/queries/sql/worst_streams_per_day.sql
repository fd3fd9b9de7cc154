WITH hosts AS (
    SELECT component, utc_date, title, host, sum(error_count) AS errors, sum(total_count) AS total
    FROM usable_rows
    GROUP BY ALL
), titles AS (
    SELECT component, utc_date, title,
           sum(errors)::BIGINT AS error_count, sum(total)::BIGINT AS total_count,
           first(host ORDER BY errors DESC, host NULLS LAST) AS worst_host,
           max(errors)::BIGINT AS worst_host_errors
    FROM hosts
    GROUP BY ALL
)
SELECT component, utc_date,
       CAST(row_number() OVER (
           PARTITION BY component, utc_date
           ORDER BY error_count / total_count DESC, error_count DESC, title) AS INT) AS worst_rank,
       title, error_count, total_count,
       (total_count - error_count) / total_count * 100 AS availability,
       worst_host, worst_host_errors
FROM titles
WHERE total_count >= 1000 AND error_count >= 1
QUALIFY worst_rank <= 10
