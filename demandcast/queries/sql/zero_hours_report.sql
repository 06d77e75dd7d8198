SELECT pickup_datetime, pickup_date, before AS pickups_hour_lag_1, after AS pickups_hour_lead_1,
       pickups > 0 AS repairable
FROM ({{overall_series}})
WHERE counted = 0
