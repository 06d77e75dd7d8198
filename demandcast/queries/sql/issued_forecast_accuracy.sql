SELECT model_name, hour(target_pickup_datetime)::INT AS target_pickup_hour, count(*) AS forecasts,
       avg(forecast_error) AS bias, avg(abs(forecast_error)) AS mae, sqrt(avg(forecast_error ** 2)) AS rmse,
       sum(abs(forecast_error)) / nullif(sum(actual_pickups), 0) AS wape
FROM ({{realised_errors}})
GROUP BY ALL
