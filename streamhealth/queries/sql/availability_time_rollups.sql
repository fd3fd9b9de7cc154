WITH buckets AS (
    SELECT component, title, bucket_start, sum(error_count) AS errors, sum(total_count) AS total
    FROM usable_rows
    GROUP BY ALL
)
SELECT grain, date_trunc(grain, bucket_start)::TIMESTAMP AS period_start, component, title,
       sum(errors)::BIGINT AS error_count, sum(total)::BIGINT AS total_count,
       (sum(total) - sum(errors)) / sum(total) * 100 AS availability, count(*) AS bucket_count,
       min((total - errors) / total * 100) AS worst_bucket_availability
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM buckets)
GROUP BY ALL
