-- The trips that have a time and a zone.
SELECT zone_id, date_trunc('hour', pickup_datetime) AS slot, received_at
FROM taxi_trips
WHERE pickup_datetime IS NOT NULL AND zone_id IS NOT NULL
