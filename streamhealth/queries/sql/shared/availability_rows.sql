-- Every availability row with its decoded time and title.
SELECT *,
       time_bucket(INTERVAL 15 MINUTE, event_time) AS bucket_start,
       date_trunc('hour', event_time) AS hour_start,
       CAST(event_time AS DATE) AS utc_date
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(
                    time_text,
                    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?( UTC|Z)')
                 AND time_text NOT LIKE '0000%'
                THEN try_cast(left(time_text, 19) AS TIMESTAMP) + to_milliseconds(
                    CAST(rpad(regexp_extract(time_text, '\.(\d{1,3})', 1), 3, '0') AS INT))
           END AS event_time,
           coalesce(length(title) > 19, false) AS has_title,
           CASE WHEN regexp_full_match(right(title, 19), '[+-]?[0-9]+')
                THEN try_cast(right(title, 19) AS BIGINT)
           END AS stream_id,
           CASE WHEN component = 'pillar' THEN app_version ELSE '' END AS version
    FROM availability_feed
)
