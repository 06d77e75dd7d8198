WITH errors AS ({{realised_errors}}),
judged AS (
    SELECT zone_id, target_pickup_datetime, issued_pickups,
           (SELECT avg(forecast_error ** 2) FROM errors
            WHERE (errors.model_name, errors.zone_id) = (timely.model_name, timely.zone_id)
              AND errors.target_pickup_datetime::DATE < timely.target_pickup_datetime::DATE) AS past_error
    FROM ({{stream_forecast_errors}}) timely
)
SELECT zone_id, target_pickup_datetime, count(*)::INT AS n_models, bool_and(coalesce(past_error, 0) > 0) AS weighted,
       if(weighted, sum(issued_pickups / past_error) / sum(1 / past_error), avg(issued_pickups)) AS blended_pickups
FROM judged
GROUP BY zone_id, target_pickup_datetime
