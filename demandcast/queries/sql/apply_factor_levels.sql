SELECT id, hour::VARCHAR AS hour_level, hour::INT AS hour_index, weekday_name, number - 1 AS weekday_index
FROM model_train_rows
LEFT JOIN range(24) hours(hour) ON hour = target_pickup_hour
LEFT JOIN ({{weekday_names}}) ON number = target_pickup_dw
