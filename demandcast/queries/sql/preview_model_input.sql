SELECT * FROM model_train_rows ORDER BY pickup_datetime, id LIMIT 100
