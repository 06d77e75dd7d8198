-- The filled and repaired series of the relation `trips`.
WITH grid AS (
    SELECT zone_id, day + to_hours(hour) AS slot
    FROM (SELECT DISTINCT zone_id FROM trips),
         (SELECT DISTINCT slot::DATE AS day FROM trips),
         (SELECT DISTINCT hour(slot) AS hour FROM trips)
), filled AS (
    SELECT zone_id, slot, count(received_at) AS counted FROM grid LEFT JOIN trips USING (zone_id, slot) GROUP BY ALL
), bordered AS (
    SELECT *, lag(counted) OVER in_order AS before, lead(counted) OVER in_order AS after
    FROM filled
    WINDOW in_order AS (PARTITION BY zone_id ORDER BY slot)
)
SELECT zone_id, slot AS pickup_datetime, slot::DATE AS pickup_date, counted, before, after,
       if(counted = 0 AND before > 0 AND after > 0, (before + after) // 2, counted) AS pickups
FROM bordered
