-- Every success row with its readable minute, in UTC and five hours behind.
SELECT *,
       time_bucket(INTERVAL 15 MINUTE, utc_minute) AS bucket_start,
       time_bucket(INTERVAL 15 MINUTE, utc_minute - INTERVAL 5 HOUR) AS local_bucket
FROM (
    SELECT *,
           CASE WHEN regexp_matches(time_text, '(?s)^\d{4}-\d\d-\d\d.([01]\d|2[0-3]):[0-5]\d')
                 AND time_text NOT LIKE '0000%'
                THEN try_cast(left(time_text, 10) || ' ' || substr(time_text, 12, 5) || ':00'
                              AS TIMESTAMP)
           END AS utc_minute
    FROM success_feed
)
