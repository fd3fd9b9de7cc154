-- Both feeds' sums per stream id and UTC bucket.
SELECT *
FROM (
    SELECT stream_id, bucket_start,
           sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
    FROM usable_rows
    WHERE stream_id IS NOT NULL
    GROUP BY ALL
) FULL JOIN (
    SELECT stream_id, bucket_start,
           sum(failures)::BIGINT AS failures, sum(successes)::BIGINT AS successes
    FROM success_rows
    WHERE stream_id IS NOT NULL AND bucket_start IS NOT NULL
      AND failures >= 0 AND successes >= 0 AND (failures > 0 OR successes > 0)
    GROUP BY ALL
) USING (stream_id, bucket_start)
