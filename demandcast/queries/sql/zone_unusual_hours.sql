SELECT *, if(pickups > usual_pickups, 'high', 'low') AS direction
FROM (
    SELECT zone_id, pickup_datetime, counted AS pickups,
           median(counted) OVER (PARTITION BY zone_id, dayofweek(pickup_date), hour(pickup_datetime)) AS usual_pickups
    FROM ({{zone_series}})
)
WHERE (pickups - usual_pickups) ** 2 > 9 * (usual_pickups + 1)
