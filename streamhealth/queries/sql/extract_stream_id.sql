SELECT title,
       CASE WHEN NOT has_title THEN 'filtered'
            WHEN stream_id IS NULL THEN 'bad_stream_id'
            ELSE 'ok'
       END AS title_status,
       CASE WHEN has_title THEN stream_id END AS stream_id,
       count(*) AS row_count, sum(total_count)::BIGINT AS total_count
FROM availability_rows
GROUP BY ALL
