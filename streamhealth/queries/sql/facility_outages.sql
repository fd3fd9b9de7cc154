WITH hit AS (
    SELECT c_facility, bucket_start, count(DISTINCT title) AS titles_hit
    FROM usable_rows JOIN facility_host_sums USING (c_facility, bucket_start, host)
    WHERE degraded AND error_count > 0
    GROUP BY ALL
)
SELECT c_facility, bucket_start, count(*) AS host_count,
       count(*) FILTER (degraded) AS degraded_hosts, titles_hit,
       sum(errors)::BIGINT AS error_count, sum(total)::BIGINT AS total_count
FROM facility_host_sums JOIN hit USING (c_facility, bucket_start)
GROUP BY c_facility, bucket_start, titles_hit
HAVING degraded_hosts >= 2 AND degraded_hosts > host_count / 2
