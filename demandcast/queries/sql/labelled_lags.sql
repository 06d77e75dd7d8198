-- Every hour of the series of the relation `trips`, with its lags and its label.
WITH series AS ({{series_with_targets}}),
totals AS (
    SELECT zone_id, pickup_date,
           list(sum(pickups)::BIGINT) OVER (PARTITION BY zone_id ORDER BY pickup_date ROWS 7 PRECEDING) AS days
    FROM series
    GROUP BY zone_id, pickup_date
), recent AS (
    SELECT *, list(pickups) OVER (PARTITION BY zone_id ORDER BY pickup_datetime ROWS 7 PRECEDING) AS hours FROM series
), labels AS (
    SELECT zone_id, pickup_datetime AS target_pickup_datetime, pickups AS target_pickups FROM series
)
SELECT zone_id, pickup_datetime, pickup_date, target_pickup_datetime, target_pickup_hour, target_pickup_dw,
       hours[-1] AS pickups_hour_lag_0, hours[-2] AS pickups_hour_lag_1, hours[-3] AS pickups_hour_lag_2,
       hours[-4] AS pickups_hour_lag_3, hours[-5] AS pickups_hour_lag_4, hours[-6] AS pickups_hour_lag_5,
       hours[-7] AS pickups_hour_lag_6, hours[-8] AS pickups_hour_lag_7, days[-2] AS pickups_date_lag_1,
       days[-3] AS pickups_date_lag_2, days[-4] AS pickups_date_lag_3, days[-5] AS pickups_date_lag_4,
       days[-6] AS pickups_date_lag_5, days[-7] AS pickups_date_lag_6, days[-8] AS pickups_date_lag_7,
       target_pickups
FROM recent
JOIN totals USING (zone_id, pickup_date)
LEFT JOIN labels USING (zone_id, target_pickup_datetime)
