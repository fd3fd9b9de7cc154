WITH neighbours AS (
    SELECT component, host,
           lag(event_time) OVER (PARTITION BY component, host ORDER BY event_time) AS last_seen_at,
           event_time AS next_seen_at
    FROM availability_rows
    WHERE host IS NOT NULL AND event_time IS NOT NULL
)
SELECT *, epoch_ms(next_seen_at) - epoch_ms(last_seen_at) AS gap_ms,
       date_diff('minute', time_bucket(INTERVAL 15 MINUTE, last_seen_at),
                 time_bucket(INTERVAL 15 MINUTE, next_seen_at)) // 15 - 1 AS empty_buckets
FROM neighbours
WHERE gap_ms > 30 * 60 * 1000
