SELECT zone_id, slot AS pickup_datetime, count(*) AS pickups,
       count(DISTINCT date_trunc('month', received_at))::INT AS batches, max(received_at) AS last_received_at
FROM ({{zoned_trips}})
GROUP BY ALL
