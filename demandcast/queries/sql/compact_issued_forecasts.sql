SELECT model_name, zone_id, target_pickup_datetime, value AS issued_pickups, scored_at, count(*) OVER same AS log_rows
FROM (SELECT *, if(isfinite(issued_pickups), issued_pickups, NULL) AS value FROM issued_forecasts)
WINDOW same AS (PARTITION BY model_name, zone_id, target_pickup_datetime)
QUALIFY row_number() OVER (same ORDER BY scored_at DESC, value DESC NULLS LAST) = 1
