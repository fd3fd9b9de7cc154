SELECT *
FROM (
    SELECT 'availability' AS feed, delivery_id, component, time_text, host,
           availability_pct AS reported_pct,
           (total_count::BIGINT - error_count) / total_count * 100 AS computed_pct
    FROM availability_feed
    WHERE total_count > 0
    UNION ALL
    SELECT 'success', delivery_id, component, time_text, host, success_rate * 100,
           successes / (failures::BIGINT + successes) * 100
    FROM success_feed
    WHERE failures::BIGINT + successes > 0
)
WHERE abs(reported_pct - computed_pct) > 0.0625
