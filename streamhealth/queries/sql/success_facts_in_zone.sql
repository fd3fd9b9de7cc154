WITH zoned AS (
    SELECT *, timezone('America/New_York', timezone('UTC', utc_minute)) AS local_time
    FROM success_rows
    WHERE utc_minute IS NOT NULL AND stream_id IS NOT NULL
)
SELECT component,
       CAST(strftime(local_time, '%Y%m%d') AS INT) AS date_key,
       CAST(hour(local_time) AS INT) AS hour_key,
       CAST(minute(local_time) // 15 * 15 AS INT) AS minute_key,
       CAST(date_diff('minute', utc_minute, local_time) AS INT) AS utc_offset_minutes,
       c_region AS region, host, stream_id,
       sum(failures)::BIGINT AS error_count, sum(successes)::BIGINT AS success_count,
       sum(zoned.success_rate) * 100 AS success_rate
FROM zoned
GROUP BY ALL
HAVING count(failures) > 0 AND count(successes) > 0 AND count(zoned.success_rate) > 0
