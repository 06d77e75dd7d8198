WITH counts AS ({{stream_hourly_counts}})
SELECT a.zone_id, a.pickup_datetime + INTERVAL 1 HOUR AS gap_start,
       date_diff('hour', a.pickup_datetime, b.pickup_datetime) - 1 AS gap_hours,
       a.pickups AS pickups_before, b.pickups AS pickups_after
FROM counts a ASOF JOIN counts b ON a.zone_id = b.zone_id AND a.pickup_datetime < b.pickup_datetime
WHERE gap_hours >= 2
