WITH winners AS (
    SELECT host, bucket_start, app_version
    FROM availability_rows
    WHERE component = 'pillar' AND host IS NOT NULL AND app_version <> '' AND event_time IS NOT NULL
    GROUP BY host, bucket_start, app_version
    QUALIFY row_number() OVER (PARTITION BY host, bucket_start ORDER BY count(*) DESC, app_version) = 1
), runs AS (
    SELECT host, app_version, min(bucket_start) AS valid_from, count(*) AS bucket_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY host ORDER BY bucket_start)
                  - row_number() OVER (PARTITION BY host, app_version ORDER BY bucket_start) AS run
        FROM winners
    )
    GROUP BY host, app_version, run
)
SELECT host, valid_from, lead(valid_from) OVER in_order AS valid_to, app_version,
       lag(app_version) OVER in_order AS previous_version, bucket_count
FROM runs
WINDOW in_order AS (PARTITION BY host ORDER BY valid_from)
