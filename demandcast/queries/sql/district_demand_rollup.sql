WITH placed AS (
    SELECT * FROM ({{zone_series}}) LEFT JOIN pickup_zones USING (zone_id)
), totals AS (
    SELECT 'zone' AS level, zone_id::VARCHAR AS area, pickup_date, sum(pickups)::BIGINT AS pickups
    FROM placed GROUP BY ALL
    UNION ALL
    SELECT 'district', coalesce(district, 'unknown'), pickup_date, sum(pickups)::BIGINT FROM placed GROUP BY ALL
    UNION ALL
    SELECT 'all', 'all', pickup_date, sum(pickups)::BIGINT FROM placed GROUP BY ALL
)
SELECT a.*, b.pickups AS pickups_week_before
FROM totals a LEFT JOIN totals b ON a.level = b.level AND a.area = b.area AND a.pickup_date - 7 = b.pickup_date
