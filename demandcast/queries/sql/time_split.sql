SELECT id, market_id, pickup_datetime,
       CASE WHEN pickup_datetime + INTERVAL 5 HOUR < TIMESTAMP '2013-03-18' THEN 'train'
            WHEN pickup_datetime >= TIMESTAMP '2013-03-18' THEN 'test' ELSE 'gap' END AS split
FROM model_train_rows
