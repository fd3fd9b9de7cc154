SELECT utc_date, component,
       CAST(3 - grouping(c_region) - grouping(c_facility) - grouping(host) AS INT) AS depth,
       c_region, c_facility, host,
       sum(error_count)::BIGINT AS error_count, sum(total_count)::BIGINT AS total_count,
       (sum(total_count) - sum(error_count)) / sum(total_count) * 100 AS availability,
       count(DISTINCT title) AS title_count
FROM usable_rows
GROUP BY utc_date, component, ROLLUP (c_region, c_facility, host)
