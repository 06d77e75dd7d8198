SELECT zone_id, pickup_datetime, counted AS counted_pickups, pickups
FROM ({{zone_series}})
WHERE pickup_datetime = TIMESTAMP '2013-03-10 02:00:00'
