-- Every field of every line, with its header name and its value as either kind of number.
SELECT *,
       CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN try_cast(value AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN try_cast(value AS DOUBLE)
       END AS number
FROM (
    SELECT file_id, line_number, position, lower_names[position] AS name, fields[position] AS value
    FROM (SELECT *, row_number() OVER () AS line_number FROM split_lines)
    JOIN split_headers USING (file_id), generate_series(1, len(names)) AS positions(position)
)
