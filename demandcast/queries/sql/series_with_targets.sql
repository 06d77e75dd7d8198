-- The repaired series of the relation `trips`, with the calendar of five hours later.
SELECT zone_id, pickup_datetime, pickup_date, pickup_datetime + INTERVAL 5 HOUR AS target_pickup_datetime,
       hour(target_pickup_datetime)::INT AS target_pickup_hour,
       (dayofweek(target_pickup_datetime) + 1)::INT AS target_pickup_dw, counted AS counted_pickups, pickups
FROM ({{repaired_series}})
