WITH reports AS (
    SELECT * FROM usable_rows WHERE component = 'pillar' AND host IS NOT NULL AND app_version <> ''
), upgrades AS (
    SELECT host, app_version, min(event_time) AS upgraded_at
    FROM reports
    GROUP BY host, app_version
    QUALIFY upgraded_at > min(upgraded_at) OVER (PARTITION BY host)
)
SELECT u.host, u.app_version, upgraded_at,
       coalesce(sum(total_count) FILTER (event_time < upgraded_at), 0)::BIGINT AS total_before,
       coalesce(sum(total_count) FILTER (event_time >= upgraded_at), 0)::BIGINT AS total_after,
       sum(total_count - error_count) FILTER (event_time < upgraded_at) / total_before * 100
           AS availability_before,
       sum(total_count - error_count) FILTER (event_time >= upgraded_at) / total_after * 100
           AS availability_after
FROM upgrades u
JOIN reports r ON r.host = u.host
    AND event_time >= upgraded_at - INTERVAL 6 HOUR AND event_time < upgraded_at + INTERVAL 6 HOUR
GROUP BY u.host, u.app_version, upgraded_at
