WITH measured AS (
    SELECT file_id, line_text, len(fields) AS field_count, len(names) AS width,
           CASE feed WHEN 'availability' THEN ['errorcount', 'successcount', 'total']
                     ELSE ['streamid', 'failures', 'successes']
           END AS whole_names,
           list_filter(
               list_transform(whole_names, lambda name: fields[list_position(lower_names, name)]),
               lambda text: NOT regexp_full_match(text, '[+-]?[0-9]+')
                            OR (text IS NOT NULL AND try_cast(text AS BIGINT) IS NULL)
           ) AS bad_wholes,
           fields[list_position(
               lower_names, CASE feed WHEN 'availability' THEN 'availability%' ELSE 'successrate' END
           )] AS rate
    FROM split_lines JOIN judged_headers USING (file_id)
    WHERE status = 'loaded'
)
SELECT file_id, line_text, reason, CAST(field_count AS INT) AS field_count, count(*) AS copies
FROM (
    SELECT *,
           CASE WHEN field_count < width THEN 'too_few_fields'
                WHEN field_count > width THEN 'too_many_fields'
                WHEN len(bad_wholes) > 0
                  OR NOT regexp_full_match(rate, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN 'bad_number'
           END AS reason
    FROM measured
)
WHERE reason IS NOT NULL
GROUP BY ALL
