-- The trips that have a time, as a single series.
SELECT 0::BIGINT AS zone_id, date_trunc('hour', pickup_datetime) AS slot, received_at
FROM taxi_trips
WHERE pickup_datetime IS NOT NULL
