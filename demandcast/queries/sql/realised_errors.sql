-- The errors of timely forecasts, on dates that have trips.
SELECT *
FROM ({{stream_forecast_errors}})
WHERE target_pickup_datetime::DATE IN (SELECT pickup_datetime::DATE FROM taxi_trips)
