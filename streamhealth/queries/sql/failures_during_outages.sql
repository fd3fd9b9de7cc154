WITH degraded AS (
    SELECT *, bucket_start - to_minutes(
               15 * row_number() OVER (PARTITION BY stream_id ORDER BY bucket_start)) AS run
    FROM stream_bucket_sums
    WHERE error_count * 100 > total_count
), outages AS (
    SELECT stream_id, min(bucket_start) AS started_at,
           max(bucket_start) + INTERVAL 15 MINUTE AS ended_at, sum(error_count)::BIGINT AS error_count
    FROM degraded
    GROUP BY stream_id, run
)
SELECT o.*, count(s.stream_id) AS success_rows,
       coalesce(sum(failures), 0)::BIGINT AS failures, coalesce(sum(successes), 0)::BIGINT AS successes
FROM outages o
LEFT JOIN (SELECT * FROM success_rows WHERE failures IS NOT NULL AND successes IS NOT NULL) s
    ON s.stream_id = o.stream_id
    AND utc_minute >= started_at AND utc_minute < ended_at + INTERVAL 30 MINUTE
GROUP BY ALL
