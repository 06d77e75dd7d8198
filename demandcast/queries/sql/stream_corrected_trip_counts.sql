SELECT zone_id, date_trunc('hour', pickup_datetime) AS pickup_datetime, count(*) AS pickups
FROM (
    SELECT DISTINCT ON (trip_id) * FROM taxi_trips
    ORDER BY received_at DESC, pickup_datetime DESC NULLS LAST, zone_id DESC NULLS LAST
)
WHERE zone_id IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1, 2
