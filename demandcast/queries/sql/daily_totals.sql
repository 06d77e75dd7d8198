SELECT pickup_date, sum(pickups_hour_lag_0)::BIGINT AS pickups, any_value(COLUMNS('pickups_date_lag_.'))
FROM ({{lag_features}})
GROUP BY pickup_date
