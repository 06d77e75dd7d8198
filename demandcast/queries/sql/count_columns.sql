-- The lags and the label, in the order of their columns.
SELECT unnest(range(16)) AS place, unnest([
    'pickups_hour_lag_0', 'pickups_hour_lag_1', 'pickups_hour_lag_2', 'pickups_hour_lag_3', 'pickups_hour_lag_4',
    'pickups_hour_lag_5', 'pickups_hour_lag_6', 'pickups_hour_lag_7', 'pickups_date_lag_1', 'pickups_date_lag_2',
    'pickups_date_lag_3', 'pickups_date_lag_4', 'pickups_date_lag_5', 'pickups_date_lag_6', 'pickups_date_lag_7',
    'target_pickups'
]) AS variable
