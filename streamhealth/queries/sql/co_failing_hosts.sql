WITH failing AS (
    SELECT c_facility, bucket_start, host, count(*) OVER (PARTITION BY c_facility, host) AS buckets
    FROM facility_host_sums
    WHERE degraded
)
SELECT c_facility, a.host AS host_a, b.host AS host_b, count(*) AS shared_buckets,
       a.buckets AS buckets_a, b.buckets AS buckets_b,
       count(*) / (a.buckets + b.buckets - count(*)) AS overlap
FROM failing a JOIN failing b USING (c_facility, bucket_start)
WHERE a.host < b.host
GROUP BY c_facility, a.host, b.host, a.buckets, b.buckets
HAVING count(*) >= 3
