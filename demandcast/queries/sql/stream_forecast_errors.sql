WITH taken AS (
    SELECT DISTINCT ON (model_name, zone_id, target_pickup_datetime)
           *, date_trunc('hour', target_pickup_datetime) AS pickup_datetime
    FROM issued_forecasts
    WHERE isfinite(issued_pickups) AND scored_at < target_pickup_datetime
    ORDER BY scored_at DESC, issued_pickups DESC
)
SELECT model_name, zone_id, target_pickup_datetime, issued_pickups, coalesce(pickups, 0) AS actual_pickups,
       issued_pickups - actual_pickups AS forecast_error
FROM taken LEFT JOIN ({{stream_hourly_counts}}) USING (zone_id, pickup_datetime)
