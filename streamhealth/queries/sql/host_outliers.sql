WITH hosts AS (
    SELECT component, utc_date, host, sum(error_count) / sum(total_count) AS error_rate
    FROM usable_rows
    WHERE host IS NOT NULL
    GROUP BY ALL
    HAVING sum(total_count) >= 1000
), centres AS (
    SELECT component, utc_date, count(*) AS peer_count, list(error_rate ORDER BY error_rate) AS rates,
           (rates[(peer_count + 1) // 2] + rates[peer_count // 2 + 1]) / 2 AS peer_median
    FROM hosts
    GROUP BY component, utc_date
), spreads AS (
    SELECT *, list_sort(list_transform(rates, lambda rate: abs(rate - peer_median))) AS gaps,
           (gaps[(peer_count + 1) // 2] + gaps[peer_count // 2 + 1]) / 2 AS peer_spread
    FROM centres
)
SELECT hosts.*, peer_count, peer_median, peer_spread,
       error_rate > peer_median + 3 * peer_spread AS is_outlier
FROM hosts JOIN spreads USING (component, utc_date)
