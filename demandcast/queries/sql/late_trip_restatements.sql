WITH earlier AS (
    WITH trips AS (SELECT * FROM ({{zoned_trips}}) WHERE received_at < TIMESTAMP '2013-03-25')
    SELECT * FROM ({{repaired_series}})
), late AS (
    SELECT zone_id, slot AS pickup_datetime, count(*) AS n
    FROM ({{zoned_trips}})
    WHERE received_at >= TIMESTAMP '2013-03-25'
    GROUP BY ALL
)
SELECT zone_id, pickup_datetime, earlier.pickups AS old_pickups, later.pickups AS new_pickups,
       coalesce(n, 0) AS late_rows
FROM earlier
JOIN ({{zone_series}}) later USING (zone_id, pickup_datetime)
LEFT JOIN late USING (zone_id, pickup_datetime)
WHERE old_pickups != new_pickups
