SELECT file_id, CAST(position AS INT) AS column_position, names[position] AS column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(try_cast(whole AS INT)) = count(value) THEN 'int'
            WHEN count(whole) = count(value) THEN 'bigint'
            WHEN count(number) = count(value) THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       count(value) AS value_count, count(line_number) - count(value) AS null_count
FROM (SELECT file_id, names, unnest(generate_series(1, len(names))) AS position FROM split_headers)
LEFT JOIN typed_fields USING (file_id, position)
GROUP BY file_id, position, names
