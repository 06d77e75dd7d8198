WITH errors AS ({{realised_errors}}),
rivals AS (
    SELECT zone_id, count(DISTINCT model_name)::INT AS n_models FROM errors GROUP BY ALL
), shared AS (
    SELECT * FROM errors JOIN rivals USING (zone_id)
    QUALIFY count(*) OVER (PARTITION BY zone_id, target_pickup_datetime) = n_models
)
SELECT zone_id, model_name, sqrt(avg(forecast_error ** 2 ORDER BY forecast_error ** 2)) AS rmse, n_models,
       count(*) AS n_hours
FROM shared
GROUP BY zone_id, model_name, n_models
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY rmse, model_name) = 1
