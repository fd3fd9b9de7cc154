SELECT *, (total_count - error_count) / total_count * 100 AS availability
FROM (
    SELECT delivery_id, component,
           (year(moment) * 10000 + month(moment) * 100 + day(moment))::INT AS date_key,
           hour(moment)::INT AS hour_key, (minute(moment) // 15 * 15)::INT AS minute_key,
           name AS stream_name, try_cast(right(name, 19) AS BIGINT) AS stream_id,
           c_facility AS facility, c_region AS region, host, version, count(*) AS released_rows,
           sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count
    FROM (
        SELECT *, trim(title, ' ') AS name, trim(time_text, ' ') AS stamp,
               regexp_extract(stamp, '[+-]\d{4}$') AS ahead,
               try_cast(left(stamp, 19) AS TIMESTAMP) - to_minutes(
                   CASE WHEN ahead = '' THEN 0
                        ELSE (ahead[1] || '1')::INT * (ahead[2:3]::INT * 60 + ahead[4:5]::INT)
                   END) AS moment
        FROM availability_rows
        WHERE has_title AND (event_time IS NULL OR stream_id IS NULL)
    )
    WHERE regexp_full_match(
              stamp,
              '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
              || '( UTC|Z|[+-](0\d|1[0-4])[0-5]\d)?')
      AND stamp NOT LIKE '0000%' AND moment IS NOT NULL
      AND length(name) > 19 AND regexp_full_match(right(name, 19), '[+-]?[0-9]+')
    GROUP BY ALL
)
WHERE stream_id IS NOT NULL AND error_count IS NOT NULL AND total_count <> 0
