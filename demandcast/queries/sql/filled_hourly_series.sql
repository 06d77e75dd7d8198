SELECT pickup_datetime, pickup_date, counted AS pickups, before AS pickups_hour_lag_1, after AS pickups_hour_lead_1
FROM ({{overall_series}})
