SELECT zone_id, slot AS pickup_datetime, count(*) AS pickups
FROM ({{zoned_trips}})
GROUP BY ALL
