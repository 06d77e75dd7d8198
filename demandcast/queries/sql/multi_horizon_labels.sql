WITH series AS ({{zone_series}}),
origins AS (
    SELECT zone_id, pickup_datetime, horizon, pickups, pickup_datetime + to_hours(horizon) AS target_pickup_datetime
    FROM series, (VALUES (1), (5), (24)) horizons(horizon)
)
SELECT origins.*, hour(target_pickup_datetime)::INT AS target_pickup_hour,
       (dayofweek(target_pickup_datetime) + 1)::INT AS target_pickup_dw, series.pickups AS target_pickups
FROM origins LEFT JOIN series ON series.zone_id = origins.zone_id AND series.pickup_datetime = target_pickup_datetime
