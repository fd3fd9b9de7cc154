WITH days AS (
    SELECT component, title, utc_date, sum(total_count)::BIGINT AS total,
           (sum(total_count) - sum(error_count)) / sum(total_count) * 100 AS pct
    FROM usable_rows
    GROUP BY ALL
)
SELECT component, title,
       coalesce(t.total, 0) AS total_today, coalesce(y.total, 0) AS total_yesterday,
       t.pct AS availability_today, y.pct AS availability_yesterday, t.pct - y.pct AS change_points,
       CASE WHEN y.total IS NULL THEN 'new' WHEN t.total IS NULL THEN 'gone' ELSE 'both' END AS presence
FROM (SELECT * FROM days WHERE utc_date = DATE '2020-03-09') t
FULL JOIN (SELECT * FROM days WHERE utc_date = DATE '2020-03-08') y USING (component, title)
