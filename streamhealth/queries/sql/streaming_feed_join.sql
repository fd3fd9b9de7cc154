SELECT *
FROM stream_bucket_sums
WHERE error_count * 100 > total_count AND failures * 100 > failures + successes
